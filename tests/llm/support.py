"""Test corpus builders and assertions shared by the operator tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df, get_physical_plan
from tunetill.llm.corpus import CORPUS_TABLES

SYLLABLES = "ba ce di fo gu ha ki lo mu ne or pa ri st th un ve wa".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row size count position draw origin identity digest document parts findings features "
    "score votes words lines total start copy bucket fingerprint own payload sha1 vector turns "
    "part copies col"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(generator: random.Random, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(generator.choices(SYLLABLES, k=generator.randint(1, 4)))
        for _ in range(count)
    ]


def prose(generator: random.Random, word_count: int) -> str:
    """Generate synthetic sentences grouped into short paragraphs."""
    words = random_words(generator, word_count)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, len(words), 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(generator: random.Random, word_count: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    words = random_words(generator, word_count)
    return generator.choice(
        [
            " ".join(word + generator.choice("#$%&*") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(words[:2] * (word_count // 2)),
        ]
    )


def write_corpus(output_dir: Path, **tables: Iterable) -> str:
    """Write every corpus table as Parquet, leaving unspecified tables empty."""
    for name, schema in CORPUS_TABLES.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, cross joins or nested loop joins."""
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
