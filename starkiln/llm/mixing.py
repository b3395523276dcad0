"""Mix data sources to target weights with hierarchical token budgets, using only built-in Spark functions.

Documents are grouped into a tree, for example by domain, language and source. Available tokens are summed bottom-up,
and the budget is then allocated top-down: siblings split their parent's budget by weight, and any shortfall in one is
redistributed to the others. A shortfall therefore affects other branches only when the siblings together can't cover
it. Each leaf then fills its budget with a prefix of its documents, in a different random order for each epoch.

Only narrow rows are shuffled to find each prefix's cutoff. The texts are then filtered without a shuffle, unless there
are too many leaves to broadcast. A task sorts the children of one node, or about the square root of a leaf's row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from starkiln.llm.documents import unpack_rows, word_count
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

LEVELS = ("domain", "lang", "source")
MAX_SHUFFLE_KEY = (1 << 63) - 1


@dataclass(frozen=True)
class Recipe:
    """The token budget and source weights for a data mixture.

    `weights` maps a node's path, such as `("web",)` or `("web", "en")`, to its weight relative to its siblings. Other
    nodes use `default_weight`, and a zero weight excludes a branch. The budget is `total_tokens` if set, otherwise
    `corpus_share` of all tokens. No leaf is read more than `max_epochs` times, even if that leaves the budget unmet.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        values = (
            *self.weights.values(),
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
        )
        if min(*values, self.max_epochs) < 0:
            raise ValueError("weights, the budget and max_epochs must not be negative")

    def weight(self, path: Column) -> Column:
        pairs = [
            (
                array(*(lit(name).cast("string") for name in node_path)),
                lit(float(weight)),
            )
            for node_path, weight in self.weights.items()
        ]
        override = (
            try_element_at(create_map(*(col for pair in pairs for col in pair)), path)
            if pairs
            else None
        )
        return coalesce(lit(override), lit(float(self.default_weight)))


def mix(
    documents: DataFrame,
    recipe: Recipe,
    levels: Sequence[Column | str] = LEVELS,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `epoch` (zero-based), `n_tokens` and `tokens_taken`.

    `tokens` is a document's token count and defaults to the word count of `text`. `tokens_taken` is lower only for
    the last document in a leaf's prefix, so that it sums to exactly the leaf's budget.

    Null is a regular group value at every level. Documents with a null or zero token count are never sampled. Rows
    with the same `doc_id` and `text` tie and are sampled together, which can put a leaf over budget. Existing columns
    with the three added names are replaced, and empty input returns an empty result. The sample is independent of
    row order and partitioning.
    """
    annotated_df = _with_sampling_metadata(documents, levels, tokens)
    token_counts_df = stage(annotated_df.drop("row"), "token-counts").filter(
        F.col("tokens") > 0
    )
    cutoffs_df = _find_epoch_cutoffs(
        token_counts_df,
        _compute_budgets(token_counts_df, recipe, len(levels)),
        recipe.seed,
    )
    keyed_df = lookup_join(
        annotated_df, cutoffs_df, "path", skewed_like=token_counts_df
    ).withColumn("place", _shuffle_key(recipe.seed))
    in_last_epoch = coalesce(F.col("place") <= F.col("last_place"), lit(False))
    n_epochs = when(
        F.col("tokens") > 0, F.col("full_epochs") + in_last_epoch.cast("long")
    )
    sampled_df = keyed_df.withColumn(
        "epoch",
        explode(when(n_epochs > 0, sequence(lit(0), (n_epochs - 1).cast("int")))),
    )
    is_cutoff_row = (F.col("epoch") == F.col("full_epochs")) & (
        F.col("place") == F.col("last_place")
    )
    return unpack_rows(
        sampled_df,
        epoch=F.col("epoch"),
        n_tokens=F.col("tokens"),
        tokens_taken=least("tokens", when(is_cutoff_row, F.col("last_tokens"))),
    )


def leaf_budgets(
    documents: DataFrame,
    recipe: Recipe,
    levels: Sequence[Column | str] = LEVELS,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the allocation `mix` would use: each leaf's `path`, its `documents` and `tokens` counts, and `budget`."""
    token_counts_df = (
        _with_sampling_metadata(documents, levels, tokens)
        .drop("row")
        .filter(F.col("tokens") > 0)
    )
    return _compute_budgets(token_counts_df, recipe, len(levels))


def _with_sampling_metadata(
    documents: DataFrame, levels: Sequence[Column | str], tokens: Column | None
) -> DataFrame:
    level_cols = (F.col(level) if isinstance(level, str) else level for level in levels)
    return documents.select(
        struct("*").alias("row"),
        array(*(col.cast("string") for col in level_cols)).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        (word_count("text") if tokens is None else tokens.cast("long")).alias("tokens"),
    )


def _compute_budgets(
    token_counts_df: DataFrame, recipe: Recipe, depth: int
) -> DataFrame:
    totals_df = token_counts_df.groupBy("path").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    weights = array(
        *(recipe.weight(F.slice("path", 1, level)) for level in range(1, depth + 1))
    )
    supply = when(
        array_min(weights) > 0, floor(F.col("tokens") * recipe.max_epochs)
    ).otherwise(0)
    leaves = stage(totals_df.withColumn("supply", supply), "leaves")
    target_tokens = (
        floor(F.sum("tokens") * recipe.corpus_share)
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    root_budget = leaves.select(least(lit(target_tokens), F.sum("supply"))).scalar()
    budgets_df = None
    for level in range(1, depth + 1):
        nodes = leaves.filter(F.col("supply") > 0).groupBy(
            F.slice("path", 1, level).alias("path")
        )
        nodes = nodes.agg(F.sum("supply").alias("supply")).withColumn(
            "parent", F.slice("path", 1, level - 1)
        )
        if budgets_df is None:
            nodes = nodes.withColumn("shared", root_budget)
        else:
            nodes = nodes.join(budgets_df.toDF("parent", "shared"), "parent")
        budgets_df = _allocate_sibling_budgets(
            nodes.withColumn("weight", recipe.weight(F.col("path")))
        )
    budget = coalesce("budget", lit(0)).alias("budget")
    return leaves.join(budgets_df, "path", "left").select(
        "path", "documents", "tokens", budget
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's `shared` budget by weight, in whole tokens, capping each child at its `supply`.

    Sorting by supply per unit of weight puts the capped children first. A child is capped if its supply doesn't exceed
    its weighted share of the budget left by the preceding children. The uncapped children split the remainder, with
    rounding applied to their cumulative shares.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.col("supply") / F.col("weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), desc("path")
    )
    remaining_budget = (
        F.col("shared") - F.sum("supply").over(running_window) + F.col("supply")
    )
    nodes = nodes.withColumn(
        "dry",
        F.col("supply")
        <= remaining_budget * (F.col("weight") / F.sum("weight").over(reverse_window)),
    )
    uncapped_weight = when(F.col("dry"), 0.0).otherwise(F.col("weight"))
    nodes = nodes.withColumn(
        "running_weight", F.sum(uncapped_weight).over(running_window)
    )
    uncapped_budget = F.col("shared") - F.sum(
        when(F.col("dry"), F.col("supply")).otherwise(0)
    ).over(parent_window)
    running_share = try_divide(
        "running_weight", F.max("running_weight").over(parent_window)
    )
    nodes = nodes.withColumn(
        "running_tokens", F.round(uncapped_budget * running_share).cast("long")
    )
    allocation = F.col("running_tokens") - lag("running_tokens", 1, 0).over(
        ordered_window
    )
    return nodes.select(
        "path", least("supply", when(~F.col("dry"), allocation)).alias("budget")
    )


def _shuffle_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key for its leaf's last epoch. Earlier, full epochs need no ordering."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), "full_epochs", "identity"), 1
    )


def _find_epoch_cutoffs(
    token_counts_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's `full_epochs`, its partial epoch's cutoff key `last_place`, and the `last_tokens` taken there.

    The cutoff is first narrowed down to one of about `sqrt(documents)` key ranges, then located within that range.
    """
    epochs_df = budgets_df.select(
        "path",
        expr("budget div tokens").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("wanted"),
        expr(f"{MAX_SHUFFLE_KEY} div ceil(sqrt(documents))").alias("range_width"),
    )
    epochs_df = stage(epochs_df, "epochs")
    keyed_df = lookup_join(
        token_counts_df, epochs_df.filter(F.col("wanted") > 0), "path"
    ).withColumn("place", _shuffle_key(seed))
    keyed_df = keyed_df.withColumn("range", expr("place div range_width"))
    cutoff_ranges_df = stage(_find_token_cutoff(keyed_df, "range"), "last-ranges")
    candidates_df = keyed_df.drop("wanted").join(cutoff_ranges_df, ["path", "range"])
    cutoffs_df = _find_token_cutoff(candidates_df, "place").toDF(
        "path", "last_place", "last_tokens"
    )
    return stage(
        epochs_df.select("path", "full_epochs").join(cutoffs_df, "path", "left"),
        "prefix-ends",
    )


def _find_token_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the `order_col` value where cumulative tokens reach `wanted`, and the tokens to take there."""
    totals_df = df.groupBy("path", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    remaining_df = totals_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_df.filter(F.col("wanted").between(1, F.col("tokens"))).select(
        "path", order_col, "wanted"
    )
