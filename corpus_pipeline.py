"""Convert raw documents to training tokens: filter by quality, remove boilerplate, deduplicate, mix, and tokenize.

Each stage takes the session, the previous stage's output, and the source table directory. All stages except the
last preserve their input columns, regardless of their names. Empty input produces empty output at every stage.

    spark-submit --py-files starkiln.zip corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from starkiln.llm import queries as production
from starkiln.llm.boilerplate import remove_boilerplate
from starkiln.llm.bpe import encode_documents
from starkiln.llm.documents import unpack_rows
from starkiln.llm.grading import grade_documents
from starkiln.llm.mixing import mix
from starkiln.llm.simhash import drop_near_duplicates
from starkiln.session import session_builder
from starkiln.sources.scratch import IterationCheckpointer


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null or wordless texts, and those flagged as toxic or junk by a classifier trained on `sf_dir`'s labels."""
    graded_df = grade_documents(
        _select_with_row_struct(docs, "text"),
        production.quality_model(spark, sf_dir),
        production.CLEAN,
    )
    return graded_df.filter("kept").select("row.*")


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more sources and recompute `n_chars`, preserving all rows and nulls."""
    cleaned_df = remove_boilerplate(
        _select_with_row_struct(docs, "doc_id", "text", "source")
    )
    return production.with_true_length(unpack_rows(cleaned_df, text=col("text")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Duplicate rows also form a cluster, as do all wordless texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, emitting a document once per epoch that selects it and dropping wordless ones.

    A null language or source is treated as a separate group.
    """
    packed_df = _select_with_row_struct(docs, "doc_id", "text", "lang", "source")
    return mix(
        packed_df.withColumn("domain", production.domain_of("source")),
        production.RECIPE,
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `n_tokens` and token `ids` for each input row. Null text has no tokens."""
    encoded_df = encode_documents(docs, production.production_vocabulary())
    return encoded_df.select(
        "doc_id", "lang", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and deleted once the next completes.
    """
    checkpointer = IterationCheckpointer(spark)
    docs = production.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = checkpointer.stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns plus a `row` struct of all columns, so an operator can't overwrite the originals."""
    return docs.select(struct("*").alias("row"), *required_cols)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("folder", help="where documents.parquet and labels.parquet lie")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
