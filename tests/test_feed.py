"""Tests for validating and parsing raw feed lines. The invalid lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from starkiln.plans.landing import FEED_LISTINGS, ingest_feed
from starkiln.sources.feed import FEED_QUARANTINE, current_listings, parse_feed
from starkiln.sources.json_lines import read_json_lines
from starkiln.sources.schemas import BUSINESS_FEED, BUSINESSES
from starkiln.sources.stores import FolderStore
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    parse_timestamp,
    make_feed_line,
    make_dataframe,
    make_listing,
)

EXPECTED_STATUSES = {
    None: "blank",
    " \t\n": "blank",
    '{"business_id": "a"': "malformed",
    '{"business_id": "a"} x': "malformed",
    '{"business_id": "a"},{"business_id": "b"}': "malformed",
    '{"business_id": "a"}]': "malformed",
    '[{"business_id": "a"}]': "malformed",
    "{'business_id': 'a'}": "malformed",
    '{"business_id": "a", "stars": NaN}': "malformed",
    "null": "malformed",
    '{"business_id": null, "stars": "many"}': "no_id",
    '{"business_id": ""}': "no_id",
    '{"BUSINESS_ID": "a"}': "no_id",
    '{"business_id": "a", "stars": "4.5"}': "bad_number",
    '{"business_id": "a", "latitude": [1]}': "bad_number",
    '{"business_id": "a", "is_open": true}': "bad_number",
    '{"business_id": "a", "review_count": 3.0}': "bad_number",
    '{"business_id": "a", "review_count": 9223372036854775808}': "bad_number",
    '{"business_id": "a", "review_count": 9223372036854775807}': "ok",
    ' { "stars" : 4, "latitude": 1e1, "is_open": null, "Stars": "x", "business_id" : "a" }\n': "ok",
    '{"business\\u005fid": "a"}': "ok",
}


def make_feed(spark, *lines):
    return make_dataframe(
        spark,
        BUSINESS_FEED,
        [make_feed_line(line_id, line) for line_id, line in enumerate(lines)],
    )


def test_parse_feed_assigns_first_matching_status(spark):
    assert (
        dict(
            parse_feed(make_feed(spark, *EXPECTED_STATUSES))
            .select("line", "status")
            .collect()
        )
        == EXPECTED_STATUSES
    )


def test_ingest_loads_valid_lines_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path
):
    attributes = {"WiFi": "no", "wifi": "other case"}
    valid_record = {
        "business_id": "a",
        "Name": "other case",
        "city": 'Côte "Est"',
        "stars": 4,
        "attributes": attributes,
    }
    target = FolderStore(spark, str(tmp_path))
    ingest_feed(make_feed(spark, valid_record, " {cut"), target)

    ingested_df = target.read(FEED_LISTINGS)
    assert set(BUSINESSES.names) < set(ingested_df.columns)
    assert_same_rows(
        ingested_df.select("name", "city", "stars", "attributes.WiFi"),
        [(None, 'Côte "Est"', 4.0, "no")],
    )
    assert_same_rows(
        target.read(FEED_QUARANTINE),
        [(1, parse_timestamp("2024-01-10"), " {cut", "malformed")],
    )


def test_latest_valid_line_replaces_entire_listing(spark):
    snapshot_df = make_dataframe(
        spark, BUSINESSES, [make_listing("a"), make_listing("b")]
    )
    lines = [
        make_feed_line(1, make_listing("a", name="tied"), "2024-02-01"),
        make_feed_line(2, {"business_id": "a", "name": "winner"}, "2024-02-01"),
        make_feed_line(3, make_listing("a", name="late but older"), "2024-01-01"),
        make_feed_line(4, make_listing("b", stars="bad"), "2024-03-01"),
    ]
    current_df = current_listings(
        snapshot_df, make_dataframe(spark, BUSINESS_FEED, lines)
    )
    assert_same_rows(
        current_df.select("business_id", "name", "state"),
        [("a", "winner", None), ("b", "B", "VQ")],
    )


def test_snapshot_read_fails_on_malformed_line(spark, tmp_path):
    path = tmp_path / "businesses.json"
    path.write_text('{"business_id": "a"}\n{"business_id": "b", "na\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json_lines(spark, "businesses", str(path)).collect()
