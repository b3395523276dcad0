"""Tests that data quality checks detect only the injected violations and that audits reconcile every row."""

import bisect
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from starkiln.quality import checks, queries, review_audits
from starkiln.quality.constraints import PRIMARY_KEYS
from starkiln.quality.releases import diff_releases
from starkiln.sources.feed import current_listings
from starkiln.sources.stores import FolderStore, write_all
from starkiln.warehouse.layout import TABLES
from starkiln.warehouse.star import LiveStar, StoredStar
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_same_rows, expected_rows, to_sorted_tuples
from tests.support.stars import collect_star_tables
from tests.support.tables import make_valid_tables, make_elite_years


def test_detects_injected_key_violations_in_stored_tables(spark, clean, tmp_path):
    tables = LiveStar(clean).tables()
    tables["category"] = tables["category"].filter("category_name != 'Bars'")
    tables["service"] = tables["service"].withColumn("service_id", lit(7).cast("long"))
    null_string = lit(None).cast("string")
    tables["review"] = tables["review"].withColumns(
        {"review_id": null_string, "business_id": null_string}
    )
    store = FolderStore(spark, str(tmp_path))
    write_all(store, tables)
    star = StoredStar(store)

    pk_violations_df = checks.validate_primary_keys(star).filter(
        "null_key_rows + repeated_rows > 0"
    )
    assert_same_rows(
        pk_violations_df, [("service", 3, 0, 1, 3), ("review", 3, 3, 0, 0)]
    )
    fk_violations_df = checks.validate_foreign_keys(star).filter("orphan_rows > 0")
    assert_same_rows(
        fk_violations_df,
        [("FK2_BUSINESS_CATEGORY", True, 3, 1, 1), ("FK4_TENDENCY", True, 3, 3, 3)],
    )
    violation_counts = Counter(
        rule for row in checks.bad_rows(star).collect() for rule in row.broken_rules
    )
    assert violation_counts == {
        "PK_SERVICE": 3,
        "PK_REVIEW": 3,
        "FK2_BUSINESS_CATEGORY": 1,
        "FK4_TENDENCY": 3,
    }


def test_every_source_review_is_loaded_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    target = FolderStore(spark, str(tmp_path))
    summary_df = review_audits.reconcile_review_load(awkward, target)
    quarantine_df = target.read(review_audits.REVIEW_QUARANTINE)
    loaded_source_query = "SELECT DISTINCT * FROM reviews SEMI JOIN kept_reviews USING (review_id, loaded_at)"
    loaded_rows = expected_rows(awkward_dir, loaded_source_query)

    assert_same_rows(
        [*to_sorted_tuples(quarantine_df.drop("outcome")), *loaded_rows],
        awkward.reviews,
    )
    rejected_counts_df = (
        summary_df.filter("outcome != 'kept'").groupBy("outcome").sum("row_count")
    )
    assert_same_rows(quarantine_df.groupBy("outcome").count(), rejected_counts_df)


def test_heavy_keys_match_exact_counts_at_1_in_500_threshold(spark, awkward_dir):
    reviews = awkward_tables()["reviews"]
    counts = Counter(
        (column, row[column])
        for row in reviews
        for column in ("business_id", "user_id")
        if row[column]
    )
    expected = [
        (*key, row_count)
        for key, row_count in counts.items()
        if row_count * 500 >= len(reviews)
    ]
    assert_same_rows(queries.approx_heavy_keys(spark, awkward_dir), expected)


def test_text_length_quantiles_are_within_rank_error_bound(spark, sample_dir):
    lengths = defaultdict(list)
    query = "SELECT stars, length(text) FROM current_reviews WHERE text NOTNULL"
    for stars, length in expected_rows(sample_dir, query):
        bisect.insort(lengths[stars], length)
    quantiles = queries.approx_text_length_quantiles(spark, sample_dir).collect()

    assert len(quantiles) == 4 * len(lengths)
    for stars, per_mille, text_count, length in quantiles:
        ranks = [
            rank
            for rank, observed_length in enumerate(lengths[stars], 1)
            if observed_length == length
        ]
        assert text_count == len(lengths[stars])
        assert (
            min(abs(rank - text_count * per_mille / 1000) for rank in ranks)
            <= 1 + text_count / 2000
        )


def test_release_changes_match_full_row_comparison(spark, awkward, awkward_dir):
    before = collect_star_tables(
        LiveStar(
            awkward.replacing(reviews=awkward.reviews.filter("year(loaded_at) < 2024"))
        )
    )
    listings_df = current_listings(awkward.businesses, awkward.business_feed)
    after = collect_star_tables(LiveStar(awkward.replacing(businesses=listings_df)))

    def group_by_primary_key(table, rows):
        rows_by_key = defaultdict(list)
        for row in rows:
            rows_by_key[
                tuple(
                    row[TABLES[table].names.index(name)] for name in PRIMARY_KEYS[table]
                )
            ].append(row)
        return rows_by_key

    expected = []
    for table in TABLES:
        old, new = group_by_primary_key(table, before[table]), group_by_primary_key(
            table, after[table]
        )
        matches = [old[key] == new[key] for key in old.keys() & new.keys()]
        expected.append(
            (
                table,
                len(new) - len(matches),
                len(old) - len(matches),
                matches.count(False),
                matches.count(True),
            )
        )
    assert_same_rows(queries.audit_release_changes(spark, awkward_dir), expected)


def test_release_diff_detects_duplicate_pair_and_ignores_fifth_decimal_place(
    clean, star_of
):
    tables = make_valid_tables()
    tables["elite_years"] += make_elite_years("bob", 2021, 2021)
    tables["businesses"][0]["latitude"] += 0.00001
    changes = {
        row.table_name: row[1:]
        for row in diff_releases(LiveStar(clean), star_of(**tables)).collect()
    }

    assert changes["elite"] == (0, 0, 1, 2)
    assert changes["business"] == (0, 0, 0, 3)
