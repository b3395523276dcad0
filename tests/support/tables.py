"""Factories for source rows with sensible defaults, and helpers to convert them to Parquet files and DataFrames."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln.sources.schemas import SOURCE_SCHEMAS, WEEKDAYS


def parse_timestamp(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)


def make_listing(business_id: str, **overrides) -> dict:
    defaults = {
        "name": business_id.title(),
        "address": "1 Mill Lane",
        "city": "Oakton",
        "state": "VQ",
        "postal_code": "00100",
        "latitude": 28.5,
        "longitude": -120.5,
        "stars": 4.0,
        "review_count": 10,
        "is_open": 1,
        "categories": "Food",
        "hours": dict.fromkeys(WEEKDAYS, "9:0-17:0"),
    }
    return {"business_id": business_id, **defaults, **overrides}


def make_review(
    review_id: str,
    date: str | None = "2022-05-01",
    loaded_at: str = "2022-05-02",
    **overrides,
) -> dict:
    defaults = {
        "user_id": "ann",
        "business_id": "cafe",
        "stars": 4.0,
        "useful": 1,
        "text": "Good tea",
    }
    return {
        "review_id": review_id,
        "date": parse_timestamp(date),
        "loaded_at": parse_timestamp(loaded_at),
        **defaults,
        **overrides,
    }


def make_reviewer(user_id: str, average_stars: float | None = 4.0) -> dict:
    return {"user_id": user_id, "average_stars": average_stars, "useful": 7}


def make_elite_years(user_id: str | None, *years: int | None) -> list[dict]:
    return [{"user_id": user_id, "year": year} for year in years]


def make_feed_line(
    line_id: int, payload: dict | str | None, exported_at: str = "2024-01-10"
) -> dict:
    line = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "line_id": line_id,
        "exported_at": parse_timestamp(exported_at),
        "line": line,
    }


def make_valid_tables() -> dict[str, list[dict]]:
    """Return source tables that pass all data quality checks and are small enough to verify every measure by hand."""
    return {
        "businesses": [
            make_listing(
                "cafe",
                categories="Food, Tea",
                attributes={"WiFi": "u'free'", "OutdoorSeating": "True"},
            ),
            make_listing(
                "bar",
                name="Joe's",
                state="KZ",
                stars=2.5,
                latitude=33.123456,
                categories="Bars",
            ),
            make_listing("shop", categories=None),
        ],
        "reviewers": [
            make_reviewer("ann", 4.5),
            make_reviewer("bob", 3.0),
            make_reviewer("cy"),
        ],
        "elite_years": [
            *make_elite_years("ann", 2020, 2021),
            *make_elite_years("bob", 2021),
        ],
        "reviews": [
            make_review("r1", stars=5.0),
            make_review("r2", user_id="bob", stars=3.0, useful=0, text="So-so, 3/5"),
            make_review("r3", user_id="bob", business_id="bar", stars=2.0, useful=4),
            make_review("r4", user_id="cy", business_id="shop"),
        ],
    }


def write_rows(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write the rows to a new Parquet file in `folder`, using the source table's schema."""
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name])
    )
    pq.write_table(arrow_table, folder / f"{uuid.uuid4().hex}.parquet")


def write_sources(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write all six source tables, distributing each table's rows round-robin across `files` Parquet files."""
    for table_name in SOURCE_SCHEMAS:
        for file_index in range(files):
            write_rows(
                folder / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[file_index::files],
            )
    return str(folder)


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so that Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
