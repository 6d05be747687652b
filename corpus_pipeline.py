"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. The underlying operators define how nulls, empty and long
texts, duplicate rows and empty tables are handled. All stages but the last preserve extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.llm.corpus import read_corpus_table
from tunetill.llm.credentials import redact_secrets
from tunetill.llm.mixing import cycling_weights, mix_sources
from tunetill.llm.near_duplicates import drop_near_duplicates
from tunetill.llm.packing import pack_into_buckets
from tunetill.llm.quality_classifier import drop_low_quality
from tunetill.llm.queries import SOURCE_WEIGHTS, read_training_labels
from tunetill.llm.tokens import token_count
from tunetill.llm.words import word_count
from tunetill.sources.scratch import new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked credential parts, then recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, word_count("text"), cycling_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document, including upsampled copies, to slots in length-bucketed batches."""
    return pack_into_buckets(docs, token_count("text"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage's output is written as Parquet to ``<output>/<stage>`` and read back for the next
    stage. ``output`` defaults to a new directory on the cluster's shared storage.
    """
    output = output or new_folder(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline in the session configured by ``spark-submit``, keeping all stage outputs."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder, which gets one dataset per stage")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus, args.output)


if __name__ == "__main__":
    main()
