"""Revenue concentration (Pareto tables) for products and customers.

Ranking and the running revenue share need a global order. They run through the
range-partitioned numbering in ``tillroll.operators.numbering``, never through a
window over the whole table in one task. The total is the last running sum, so the
cumulative share ends at exactly 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.marts import CUSTOMER_SALES_SUMMARY_SQL, PRODUCT_SALES_SUMMARY_SQL
from tillroll.operators.numbering import rank_with_running_sum


def revenue_concentration(summary: DataFrame, key: str, label: str, share: float = 0.8) -> DataFrame:
    """Rank rows by Revenue (largest first, ties to the smaller key) with shares of the total.

    InTopShare marks the shortest prefix of ranks whose cumulative share reaches ``share``:
    a row is in it when the row before it has a CumulativeShare still below ``share``.
    """
    rows = summary.select(key, label, "Revenue")
    ranked = rank_with_running_sum(rows, [F.desc("Revenue"), F.asc(key)], "Rank", "Revenue",
                                   "_running", total_name="_total", before_name="_before")
    total = F.col("_total")
    return ranked.select(
        key, label, "Revenue", "Rank",
        F.try_divide(F.col("Revenue"), total).alias("RevenueShare"),
        F.try_divide("_running", total).alias("CumulativeShare"),
        (F.try_divide("_before", total) < F.lit(share)).alias("InTopShare"),
    )


def product_revenue_concentration(products: DataFrame, share: float = 0.8) -> DataFrame:
    """Pareto table over the product summary."""
    return revenue_concentration(products, "ProductKey", "StockCode", share)


def customer_revenue_concentration(customers: DataFrame, share: float = 0.8) -> DataFrame:
    """Pareto table over the customer summary."""
    return revenue_concentration(customers, "CustomerKey", "CustomerID", share)


def _concentration_sql(summary_sql: str, key: str, label: str, share: float = 0.8) -> str:
    return f"""
WITH s AS (SELECT {key}, {label}, Revenue, Revenue AS r FROM ({summary_sql})),
t AS (SELECT sum(r) AS total FROM s),
k AS (SELECT s.*, CAST(row_number() OVER (ORDER BY Revenue DESC, {key}) AS BIGINT) AS Rank,
             sum(r) OVER (ORDER BY Revenue DESC, {key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM s)
SELECT {key}, {label}, Revenue, Rank,
       Revenue / CAST(total AS DOUBLE) AS RevenueShare,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS CumulativeShare,
       coalesce(lag(running) OVER (ORDER BY Rank), 0) / total < {share} AS InTopShare
FROM k, t
"""


PRODUCT_REVENUE_CONCENTRATION_SQL = _concentration_sql(PRODUCT_SALES_SUMMARY_SQL, "ProductKey", "StockCode")
CUSTOMER_REVENUE_CONCENTRATION_SQL = _concentration_sql(CUSTOMER_SALES_SUMMARY_SQL, "CustomerKey", "CustomerID")
