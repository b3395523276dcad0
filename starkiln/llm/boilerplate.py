"""Line-level deduplication: a line that appears on many distinct sites is boilerplate and is removed everywhere.

Distinct sites per line are estimated with HyperLogLog sketches, which are built per task and merged during
aggregation, so a line on a billion pages costs one small sketch per task. Exact counts are computed only for
lines whose estimate is too close to the threshold to be reliable.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from starkiln.llm.documents import document_key, unpack_rows, join_decisions
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

WHITESPACE_CHARS = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateRule:
    """Classifies a line as boilerplate if it occurs with at least `min_sites` distinct values of the `site` column.

    Each sketch has `2 ** sketch_bits` registers. Estimates within `standard_errors` of the threshold are verified
    with an exact count.
    """

    site: str = "source"
    min_sites: int = 10
    sketch_bits: int = 10
    standard_errors: float = 6.0

    def __post_init__(self):
        if self.min_sites < 2:
            raise ValueError(
                "min_sites must be at least 2, or every line would be boilerplate"
            )

    @property
    def margin(self) -> int:
        return math.ceil(
            self.min_sites
            * self.standard_errors
            * 1.04
            / math.sqrt(1 << self.sketch_bits)
        )


def remove_boilerplate(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines from `text` and add a `removed_lines` count, preserving all rows and columns.

    Lines are split on line feeds and trimmed before comparison. Blank lines are always kept. Null sites are not
    counted, but their rows are still cleaned. Duplicates within a site, including duplicate rows, do not increase
    a line's site count, and the `min_sites` threshold is inclusive. Null text stays null, and text that is entirely
    boilerplate becomes empty. An existing `removed_lines` column is overwritten. Empty input gives an empty result.
    """
    lines = _lines(documents, rule)
    matches = lookup_join(
        lines,
        _find_boilerplate(lines, rule).select("line_hash"),
        "line_hash",
        "left_semi",
    )
    removals = stage(
        matches.groupBy("key").agg(collect_set("place").alias("places")), "removals"
    )
    joined = join_decisions(documents, removals).withColumn(
        "lines", when(isnotnull("places"), split("row.text", "\n"))
    )
    return unpack_rows(
        joined,
        text=coalesce(_remove_lines_at(col("lines"), col("places")), "row.text"),
        removed_lines=coalesce(array_size("places"), lit(0)).cast("long"),
    )


def boilerplate_lines(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return the `line_hash`, `sites` count and `is_exact` flag of each line that `remove_boilerplate` removes."""
    return _find_boilerplate(_lines(documents, rule), rule)


def _lines(documents: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Stage one narrow row per non-blank line, so that the texts are split only once for all counts."""
    site_hash = when(isnotnull(rule.site), xxhash64(rule.site))
    lines = documents.select(
        document_key().alias("key"), site_hash.alias("site"), "text"
    ).select("key", "site", posexplode(split("text", "\n")).alias("place", "line"))
    line = btrim("line", lit(WHITESPACE_CHARS))
    return stage(
        lines.filter(line != "").select(
            "key", "site", "place", xxhash64(line).alias("line_hash")
        ),
        "lines",
    )


def _find_boilerplate(lines: DataFrame, rule: BoilerplateRule) -> DataFrame:
    estimate = hll_sketch_estimate(hll_sketch_agg("site", rule.sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = stage(
        approx_counts.filter(col("sites") >= rule.min_sites - rule.margin), "candidates"
    )
    is_certain = col("sites") > rule.min_sites + rule.margin
    borderline = lookup_join(
        lines,
        candidates.filter(~is_certain).select("line_hash"),
        "line_hash",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    verified = exact_counts.filter(col("sites") >= rule.min_sites).withColumn(
        "is_exact", lit(True)
    )
    return stage(
        verified.unionByName(
            candidates.filter(is_certain).withColumn("is_exact", lit(False))
        ),
        "boilerplate",
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), array_size(lines) - 1), positions
    )
    return array_join(transform(remaining_positions, lambda pos: get(lines, pos)), "\n")
