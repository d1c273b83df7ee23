"""Mix sources to target weights within a token budget.

Documents form a tree: domain, language, source. The budget flows down it by weight. A
branch can give at most its tokens times the allowed number of epochs; what it can't
give goes to its siblings first, because a parent only gets what its branches hold
together. Each leaf then repeats its documents for whole epochs and fills the rest
with a prefix of a seeded order, cut at the document boundary nearest to the budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

LEVELS = ("domain", "lang", "source")
#: Relative weights by value; a value that isn't named weighs 1.
WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"short": 1.0, "medium": 2.0, "long": 2.0},
    "lang": {"en": 3.0},
    "source": {},
}
BUDGET_SHARE = 0.5
MAX_EPOCHS = 3
SEED = 17
#: The seeded order is cut into so many slices per leaf; only one of them is sorted.
SLICES = 4096


def token_count(text: Column | str = "text") -> Column:
    """Words separated by white space, as a stand-in for tokens; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    named = [F.lit(x) for pair in weights.items() for x in pair]
    return F.coalesce(F.create_map(*named)[F.col(level)], F.lit(1.0)) if named else F.lit(1.0)


def _same(left: str, right: str, levels: tuple[str, ...]) -> Column:
    out = F.lit(True)
    for level in levels:
        out = out & F.col(f"{left}.{level}").eqNullSafe(F.col(f"{right}.{level}"))
    return out


def _share_out(branches: DataFrame, parent: tuple[str, ...], level: str, weights: Mapping[str, float]) -> DataFrame:
    """Split ``parent_budget`` among the branches of each parent by weight, none above its ``capacity``.

    In order of capacity per weight, a branch is full if everyone from it on could be given
    that much per weight. The others share what the full ones leave.
    """
    rows = branches.withColumn("w", _weight(level, weights)).withColumn("fills_at", F.col("capacity") / F.col("w"))
    order = [F.col("fills_at"), F.col(level)]
    group = Window.partitionBy(*parent, F.lit(0))
    before = group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = group.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = (rows.withColumn("given", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
            .withColumn("full", F.col("given") + F.col("fills_at") * F.sum("w").over(after) <= F.col("parent_budget")))
    left = F.col("parent_budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(group)
    return (rows.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(left * F.col("w") / open_weight))
            .drop("w", "fills_at", "given", "full", "parent_budget"))


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Tokens to take from each leaf; ``leaves`` has LEVELS and ``tokens``, one row per leaf."""
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    budgets, parent = None, ()
    for depth in range(1, len(LEVELS) + 1):
        levels = LEVELS[:depth]
        branches = leaves if depth == len(LEVELS) else leaves.groupBy(*levels).agg(F.sum("capacity").alias("capacity"))
        if budgets is None:
            total = leaves.agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("parent_budget"))
            branches = branches.crossJoin(F.broadcast(total))
        else:
            above = budgets.select(*parent, F.col("budget").alias("parent_budget"))
            branches = branches.alias("b").join(above.alias("a"), _same("b", "a", parent)).select("b.*", "parent_budget")
        budgets, parent = _share_out(branches, parent, levels[-1], weights.get(levels[-1], {})), levels
    return budgets


def mix(documents: DataFrame, budget_share: float = BUDGET_SHARE, seed: int = SEED,
        weights: Mapping[str, Mapping[str, float]] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``doc_id``, the tree levels, ``n_tokens`` and ``epochs`` (how often to use it) of each chosen document.

    ``documents`` has ``doc_id``, LEVELS and ``n_tokens``. The budget is a share of all tokens. A
    null level is a branch of its own. Documents without tokens are never chosen. Repeated rows
    are documents of their own. Which documents fill the last, partial epoch depends
    only on the seed and their ids.
    """
    documents = documents.select("doc_id", *LEVELS, "n_tokens").filter("n_tokens > 0")
    slice_ = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES))
    documents = documents.withColumn("slice", slice_)
    slices = checkpoint(documents.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("slice_tokens")))
    leaves = slices.groupBy(*LEVELS).agg(F.sum("slice_tokens").alias("tokens"))
    total = slices.agg(F.sum("slice_tokens")).first()[0] or 0
    budgets = (leaf_budgets(leaves, total * budget_share, weights, max_epochs)
               .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
               .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")))
    earlier = (Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("earlier", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)))
    plan = (slices.alias("s").join(budgets.alias("b"), _same("s", "b", LEVELS))
            .select("s.*", "whole", (F.col("rest") - F.col("earlier")).alias("room")))
    plan = checkpoint(plan)
    placed = (documents.alias("d").join(plan.alias("p"), _same("d", "p", (*LEVELS, "slice")))
              .select("d.*", "whole", "room", (F.col("room") >= F.col("slice_tokens")).alias("all_fit")))
    cut = (F.col("room") > 0) & ~F.col("all_fit")
    within = Window.partitionBy(*LEVELS, "slice").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("n_tokens").over(within) - F.col("n_tokens") / 2
    partly = placed.filter(cut).withColumn("extra", (middle <= F.col("room")).cast("long"))
    whole = placed.filter(~cut).withColumn("extra", F.col("all_fit").cast("long"))
    return (whole.unionByName(partly).withColumn("epochs", F.col("whole") + F.col("extra")).filter("epochs > 0")
            .select("doc_id", *LEVELS, "n_tokens", "epochs"))


def with_levels(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_tokens`` and, as the domain, how long the text is: short, medium or long."""
    counted = documents.select("doc_id", "lang", "source", token_count().alias("n_tokens"))
    return counted.withColumn("domain", F.when(F.col("n_tokens") < 150, "short")
                              .when(F.col("n_tokens") < 800, "medium").otherwise("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table in a folder."""
    return mix(with_levels(spark.read.parquet(f"{folder}/documents.parquet")))
