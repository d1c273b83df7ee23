"""Market-basket analysis: product pairs, frequent itemsets and association rules.

A basket is the set of distinct stock codes on one invoice. Itemsets are counted size by size: each
basket extends the frequent sets it holds by one more common product, so only counts and what is left of
the baskets are shuffled.
Pairs are counted directly. A basket holds at most one entry per product, so its size is bounded by the
product catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import DIM_PRODUCT_SQL, FACT_SALES_SQL, broadcast_if_small
from tillroll.session import checkpoint


def baskets_from_wide(wide: DataFrame) -> DataFrame:
    """Baskets from the wide view: the dimension's stock codes of each numbered invoice."""
    lines = wide.where(F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull())
    return lines.groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("items"))


def _mine(basket_sets: DataFrame, min_count: float) -> DataFrame:
    """Every itemset held by at least ``min_count`` baskets, with its basket count."""
    enough = F.col("freq") >= F.lit(min_count)
    common = checkpoint(basket_sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
                        .where(enough))
    lines = basket_sets.withColumn("basket", F.monotonically_increasing_id()).select("basket", F.explode("items").alias("item"))
    kept = (lines.join(broadcast_if_small(common.select("item")), "item", "left_semi")
            .groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("rest")))
    # Baskets that hold the same common products are followed as one.
    held = checkpoint(kept.groupBy("rest").agg(F.count(F.lit(1)).alias("n")))
    held = held.select(F.array().cast("array<string>").alias("items"), "rest", "n")
    found = level = common.select(F.array("item").alias("items"), "freq")
    while not level.isEmpty():
        # A basket holds each frequent set once, with the products that may still follow its last one.
        longer = (held.select("items", "rest", "n", F.posexplode("rest").alias("at", "item"))
                  .where(F.col("at") + 1 < F.size("rest"))
                  .select(F.concat("items", F.array("item")).alias("items"),
                          F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n"))
        level = checkpoint(longer.select("items", "n", F.explode("rest").alias("item"))
                           .groupBy("items", "item").agg(F.sum("n").alias("freq")).where(enough))
        # Only products that are frequent after a set can be in a longer frequent set that begins with it.
        follow = level.groupBy("items").agg(F.collect_list("item").alias("follow")).where(F.size("follow") > 1)
        held = checkpoint(longer.where(F.size("rest") > 1).join(broadcast_if_small(follow), "items")
                          .select("items", F.array_intersect("rest", "follow").alias("rest"), "n")
                          .where(F.size("rest") > 1).groupBy("items", "rest").agg(F.sum("n").alias("n")))
        found = found.unionByName(level.select(F.concat("items", F.array("item")).alias("items"), "freq"))
    return found


def _materialised(basket_sets: DataFrame) -> DataFrame:
    """Mining reads its input several times; the baskets are built once and checkpointed."""
    return checkpoint(basket_sets)


def frequent_itemsets(basket_sets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """All non-empty sets of products found together on at least ``min_support`` of baskets."""
    basket_sets = _materialised(basket_sets)
    total = basket_sets.count()
    mined = _mine(basket_sets, min_support * total)
    return mined.select(F.array_sort("items").alias("Items"), F.size("items").alias("Size"),
                        F.col("freq").alias("Invoices"),
                        (F.col("freq") / F.lit(total)).alias("Support"))


def product_pair_counts(basket_sets: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Unordered product pairs held together by at least ``min_invoices`` baskets.

    Only products on that many baskets can be in such a pair, so the others are left out
    before each basket's pairs are listed. A join lists them, so that Spark can split a very
    large basket over tasks.
    """
    numbered = _materialised(basket_sets.withColumn("basket", F.monotonically_increasing_id()))
    total = numbered.count()
    lines = numbered.select("basket", F.explode("items").alias("StockCodeA"))
    common = lines.groupBy("StockCodeA").count().where(F.col("count") >= min_invoices).select("StockCodeA")
    lines = lines.join(common, "StockCodeA", "left_semi")
    pairs = lines.join(lines.withColumnRenamed("StockCodeA", "StockCodeB"), "basket").where("StockCodeA < StockCodeB")
    return (pairs.groupBy("StockCodeA", "StockCodeB").agg(F.count(F.lit(1)).alias("Invoices"))
            .where(F.col("Invoices") >= min_invoices)
            .withColumn("Support", F.col("Invoices") / F.lit(total)))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    """Rules 'antecedent -> consequent' from each frequent set, with confidence and lift.

    Every subset of a frequent set is frequent, so each rule finds its antecedent's and
    its consequent's counts among the itemsets themselves.
    """
    itemsets = checkpoint(itemsets)
    rules = (itemsets.where(F.col("Size") >= 2)
             .select("Items", "Invoices", "Support", F.explode("Items").alias("Consequent"))
             .withColumn("Antecedent", F.array_except("Items", F.array("Consequent"))))
    antecedents = itemsets.select(F.col("Items").alias("Antecedent"), F.col("Invoices").alias("_ante"))
    consequents = itemsets.where(F.col("Size") == 1).select(
        F.col("Items")[0].alias("Consequent"), F.col("Support").alias("_cons_support"))
    confidence = F.col("Invoices") / F.col("_ante")
    return (rules.join(antecedents, "Antecedent").join(consequents, "Consequent")
            .withColumn("Confidence", confidence)
            .where(F.col("Confidence") >= F.lit(min_confidence))
            .select("Antecedent", "Consequent", "Support", "Confidence",
                    (F.col("Confidence") / F.col("_cons_support")).alias("Lift")))


# Test queries over the same tables in DuckDB SQL.
_BASKET_LINES_SQL = f"""
SELECT DISTINCT f.InvoiceNo, p.StockCode FROM ({FACT_SALES_SQL}) AS f JOIN ({DIM_PRODUCT_SQL}) AS p
ON f.ProductKey = p.ProductKey WHERE f.InvoiceNo IS NOT NULL
"""

PRODUCT_PAIR_COUNTS_SQL = f"""
WITH e AS ({_BASKET_LINES_SQL}), n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM e)
SELECT a.StockCode AS StockCodeA, b.StockCode AS StockCodeB, count(*) AS Invoices,
       count(*) / (SELECT n FROM n) AS Support
FROM e a JOIN e b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
GROUP BY ALL HAVING count(*) >= 20
"""

def _itemsets_sql(min_support: float = 0.02, max_size: int = 16) -> str:
    """Level-wise itemset counting in SQL: sets of size k+1 extend frequent sets of size k."""
    ctes = [
        f"e AS ({_BASKET_LINES_SQL})",
        "n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM e)",
        f"t AS (SELECT {min_support} * n AS t FROM n)",
        "ef AS (SELECT * FROM e WHERE StockCode IN "
        "(SELECT StockCode FROM e GROUP BY StockCode HAVING count(*) >= (SELECT t FROM t)))",
        "k1 AS (SELECT InvoiceNo, [StockCode] AS items FROM ef)",
    ]
    for k in range(2, max_size + 1):
        ctes.append(f"c{k} AS (SELECT c.InvoiceNo, list_append(c.items, ef.StockCode) AS items FROM k{k - 1} c "
                    f"JOIN ef ON c.InvoiceNo = ef.InvoiceNo AND ef.StockCode > c.items[-1])")
        ctes.append(f"f{k} AS (SELECT items FROM c{k} GROUP BY items HAVING count(*) >= (SELECT t FROM t))")
        ctes.append(f"k{k} AS (SELECT * FROM c{k} WHERE items IN (SELECT items FROM f{k}))")
    union = " UNION ALL ".join(f"SELECT items FROM k{k}" for k in range(1, max_size + 1))
    return ("WITH " + ",\n".join(ctes) + f"""
SELECT items AS Items, CAST(len(items) AS INTEGER) AS Size, count(*) AS Invoices,
       count(*) / (SELECT n FROM n) AS Support
FROM ({union}) GROUP BY items""")


FREQUENT_ITEMSETS_SQL = _itemsets_sql()

ASSOCIATION_RULES_SQL = f"""
WITH s AS ({FREQUENT_ITEMSETS_SQL}),
r AS (SELECT Items, Invoices, Support, unnest(Items) AS Consequent FROM s WHERE Size >= 2),
q AS (SELECT list_filter(Items, lambda x: x <> Consequent) AS Antecedent, Consequent, Invoices, Support FROM r)
SELECT q.Antecedent, q.Consequent, q.Support, q.Invoices / a.Invoices AS Confidence,
       (q.Invoices / a.Invoices) / c.Support AS Lift
FROM q JOIN s a ON a.Items = q.Antecedent JOIN s c ON c.Size = 1 AND c.Items[1] = q.Consequent
WHERE q.Invoices / a.Invoices >= 0.3
"""
