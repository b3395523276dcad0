"""Helpers for building small document DataFrames in tests. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, Row, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()

# Common edge cases: null, empty, whitespace-only, unusual whitespace, non-Latin scripts and a single character.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\nword\n\n",
    "no\xa0break\u2003em\x1cfile\x85next",
    "漢字とかな、 и кириллица 🙂🙂 ÉCOLE İ",
    "nul\x00inside",
    "x",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential `doc_id` values starting at 0."""
    return make_documents_from_rows(spark, list(enumerate(texts)))


def make_documents_from_rows(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by `doc_id` ascending, nulls first."""
    return sorted(
        df.collect(),
        key=lambda row: (row.doc_id is not None, row.doc_id or 0, str(row)),
    )
