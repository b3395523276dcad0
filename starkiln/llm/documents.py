"""Document keys, and helpers for joining narrow decision tables back to the full documents.

A document table has `doc_id` and `text` columns, plus any others. Ids should be unique, but duplicates are
tolerated: rows are keyed on both id and text, and null is treated as a regular id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Return a non-null composite key that sorts by `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def pack_with_key(documents: DataFrame) -> DataFrame:
    """Return each document's `key` and a `row` struct of its columns, avoiding collisions with temporary columns."""
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `pack_with_key(documents)` to `decisions`, which has at most one row per `key`.

    Decisions grow with the corpus, so they are never broadcast. A shuffle hash join builds on the narrow decisions,
    so the texts are shuffled once and streamed without sorting.
    """
    return pack_with_key(documents).join(decisions.hint("shuffle_hash"), "key", how)


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add the given columns, replacing any with the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")
