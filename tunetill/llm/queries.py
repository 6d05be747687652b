"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.llm import credentials, pii_candidates
from tunetill.llm.corpus import read_corpus_table
from tunetill.llm.impact_search import (
    build_impact_index,
    quantise_embeddings,
    search_impact_index,
)
from tunetill.llm.mixing import cycling_weights, plan_mixture
from tunetill.llm.near_duplicates import find_near_duplicate_groups
from tunetill.llm.packing import pack_into_buckets
from tunetill.llm.pii import find_personal_data, fit_pii_model
from tunetill.llm.pii_examples import generate_synthetic_examples
from tunetill.llm.quality_classifier import classify_quality
from tunetill.llm.quality_rules import evaluate_quality
from tunetill.llm.spans import count_spans, format_spans
from tunetill.llm.tokens import token_count
from tunetill.llm.warc_pages import archive_pages, page_inventory
from tunetill.llm.words import word_count
from tunetill.sources.scratch import materialize, new_folder

SOURCE_WEIGHTS = (1, 2, 3)


def bucketed_batches(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document a position in length-bucketed batches of BPE tokens."""
    return pack_into_buckets(
        read_corpus_table(spark, corpus, "documents"), token_count("text")
    )


def secret_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong findings, plus all spans."""
    strong_spans = F.filter(
        "findings", lambda span: span["kind"].isin(*credentials.STRONG_DETECTORS)
    )
    kinds = list(credentials.DETECTORS)
    sort_fields = ["start", "kind"]
    return credentials.find_secrets(
        read_corpus_table(spark, corpus, "documents")
    ).select(
        "doc_id",
        *[
            count_spans(strong_spans, kind).alias(f"n_{kind}")
            for kind in credentials.STRONG_DETECTORS
        ],
        F.sha2(format_spans(strong_spans, kinds, sort_fields), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings"), kinds, sort_fields).alias("spans"),
    )


def personal_data_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report PII per document: counts and a digest of ``certain`` findings, plus all spans."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("findings", lambda span: span["certain"])
    kinds = pii_candidates.KINDS
    sort_fields = ["kind", "start"]
    return find_personal_data(
        read_corpus_table(spark, corpus, "documents"), model
    ).select(
        "doc_id",
        *[
            count_spans(certain_spans, kind).alias(f"n_{kind}")
            for kind in pii_candidates.CERTAIN_KINDS
        ],
        F.sha2(format_spans(certain_spans, kinds, sort_fields), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings"), kinds, sort_fields).alias("spans"),
    )


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back an inventory."""
    archive_dir = new_folder(spark, "warc")
    archive_pages(read_corpus_table(spark, corpus, "pages"), archive_dir)
    return page_inventory(spark, archive_dir)


def best_inner_products(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors_df = materialize(
        quantise_embeddings(read_corpus_table(spark, corpus, "embeddings")), "vectors"
    )
    return search_impact_index(
        build_impact_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's statistics and whether it passes the weighted quality rules."""
    evaluated_df = evaluate_quality(read_corpus_table(spark, corpus, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_corpus_table(spark, corpus, "documents")
    return find_near_duplicate_groups(docs, width=3, threshold=0.9)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, corpus, "documents")
    scored_df = classify_quality(docs, read_training_labels(spark, corpus))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture."""
    docs = read_corpus_table(spark, corpus, "documents")
    doc_sizes_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan_df = plan_mixture(doc_sizes_df, F.col("size"), cycling_weights(SOURCE_WEIGHTS))
    sampled_word_count = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "row.doc_id", "size", "source_size", "target", sampled_word_count, "row.source"
    )


def read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the labels, excluding those held out for evaluation."""
    return read_corpus_table(spark, corpus, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
