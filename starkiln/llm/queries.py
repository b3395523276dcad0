"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The directory contains two Parquet tables: `documents` (doc_id, text, lang, source, n_chars) and `labels`
(doc_id, quality, toxic).
"""

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    when,
    xxhash64,
)

from starkiln.llm import bpe
from starkiln.llm.boilerplate import remove_boilerplate
from starkiln.llm.grading import GradeModel, fit_grades, grade_documents
from starkiln.llm.mixing import Recipe, mix
from starkiln.llm.repetition import evaluate_repetition
from starkiln.llm.sharding import assign_shards
from starkiln.llm.simhash import near_duplicate_groups
from starkiln.llm.substrings import remove_repeated_passages

# Ordinal quality grades. Toxic text ranks lowest because it harms training more than junk does.
TOXIC, JUNK, CLEAN = range(3)

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Training mixture settings. Sources not listed under a curated domain default to web.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 5, "books": 3, "news": 2}
LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 2}
RECIPE = Recipe(
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, lang): weight
            for domain in DOMAIN_WEIGHTS
            for lang, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    corpus_share=0.9,
    max_epochs=2,
    seed=42,
)

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT source) >= 10 AS is_boilerplate FROM lines GROUP BY bare
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS removed_lines
    FROM lines JOIN spread USING (bare)
    GROUP BY doc_id
)
SELECT
    doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it passes the quality filter."""
    return grade_documents(
        _texts(spark, data_dir), quality_model(spark, data_dir), CLEAN
    ).drop("text")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each cleaned text and the removed spans."""
    return remove_repeated_passages(_texts(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, coverage ratios, and whether it passes the rules."""
    return evaluate_repetition(_texts(spark, data_dir)).drop("text")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and count the lines removed from each document."""
    return with_true_length(
        remove_boilerplate(read_table(spark, data_dir, "documents"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = production_vocabulary(tokenizer_dir)

    # Chained directly onto the encoder, this UDF runs in the same worker, so token ids avoid a JVM round trip.
    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def hash_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = bpe.Decoder(vocabulary)
        for batch in batches:
            columns = {
                "n_tokens": batch.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(np.asarray(ids.values, "<u4")).hexdigest()
                    for ids in batch
                ],
                "decoded_sha256": [
                    hashlib.sha256(text.as_buffer()).hexdigest()
                    for text in decoder.decode(batch)
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    digests_df = _texts(spark, data_dir).select(
        "doc_id", hash_tokens(bpe.encode("text", vocabulary)).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using `RECIPE`, returning one row per document and epoch with its domain and tokens used."""
    return mix(
        read_table(spark, data_dir, "documents").withColumn(
            "domain", domain_of("source")
        ),
        RECIPE,
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards. Identical texts share a shard.

    `law` records the balancing criterion, which is bytes. Changing the shard count requires repacking, so
    `grown_shard` (the row's shard if one more shard were added) is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = _texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    assigned_df = assign_shards(
        metadata_df, col("size"), col("text_hash"), shards=SHARDS
    )
    return assigned_df.drop("text_hash").withColumn(
        "grown_shard", lit(None).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """Fit an ordinal quality model on the `labels` table, ignoring rows where nulls leave the grade undetermined."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when((col("toxic") == 0) & (col("quality") == 0), JUNK)
        .when((col("toxic") == 0) & (col("quality") == 1), CLEAN)
    )
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_grades(_texts(spark, data_dir), labels_df, CLEAN)


def production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load `RANK_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return bpe.Vocabulary.from_rank_file(Path(tokenizer_dir) / RANK_FILE)


def domain_of(source_col: str) -> Column:
    curated = (
        when(col(source_col).isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated, lit("web"))


def with_true_length(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
