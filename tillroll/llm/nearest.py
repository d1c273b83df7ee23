"""Nearest vectors by cosine: a join of blocks of queries with blocks of candidates.

Vectors are scaled to unit length and rounded to 8-bit numbers. The product of two blocks
gives every similarity up to a known rounding error, so a candidate whose best possible
similarity lies below a query's k-th certain one is out. The rest are computed again in
double precision. Each product of two blocks keeps k candidates per query, and
those are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

NEIGHBOURS = 5
QUERY_EVERY = 50
BLOCK_ROWS = 4096


def _usable(vector: Column) -> Column:
    """Vectors with a direction: no missing or non-finite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about BLOCK_ROWS: (size, block, ids, values), spread over as many partitions."""
    count = max(1, -(-vectors.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    placed = vectors.select("*", F.size("embedding").alias("size"), block.alias("block")).repartition(count, "size", "block")
    packed = placed.groupBy("size", "block").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).alias("rows"))
    return packed.select("size", "block", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("values")), count


def _tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of queries beside every block of candidates whose vectors have the same size."""
    (asked, _), (given, count) = (_blocks(t) for t in (queries, candidates))
    # Each block of candidates stays where it was packed, and a copy of every block of queries comes to it.
    asked = checkpoint(asked.select("size", F.col("ids").alias("query_ids"), F.col("values").alias("queries")))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    return (asked.repartition(count, "size", "block").join(given.hint("merge"), ["size", "block"])
            .select("size", "query_ids", "queries", "ids", "values"))


def _matrix(values: pa.ListScalar, size: int) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers, their scale, and the length of the rounding error of each unit vector."""
    unit = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.sqrt(((unit - small * scale) ** 2).sum(axis=1))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; equal vectors give equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _tile(k: int):
    """The k best candidates of each query in each pair of blocks."""
    def best(size: int, query_ids, queries, ids, candidates) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        small_q, scale_q, error_q = _rounded(queries)
        small_c, scale_c, error_c = _rounded(candidates)
        for start in range(0, len(queries), 512):
            part = slice(start, start + 512)
            product = small_q[part].astype(np.float32) @ small_c.astype(np.float32).T
            near = product * scale_q[part, None] * scale_c
            slack = error_q[part, None] * (1 + error_c) + error_c + 1e-6
            near[query_ids[part, None] == ids] = -np.inf
            certain = near - slack
            floor = np.full(len(near), -np.inf)
            if len(ids) > k:
                floor = np.partition(certain, len(ids) - k, axis=1)[:, len(ids) - k]
            q, c = np.nonzero((near + slack >= floor[:, None]) & (near > -np.inf))
            score = _cosine(queries[part][q], candidates[c])
            order = np.lexsort((ids[c], -score, q))
            q, c, score = q[order], c[order], score[order]
            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
            yield query_ids[part][q[kept]], ids[c[kept]], score[kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                size = batch["size"][i].as_py()
                ids = [batch[name][i].values.to_numpy() for name in ("query_ids", "ids")]
                for found in best(size, ids[0], _matrix(batch["queries"][i], size), ids[1], _matrix(batch["values"][i], size)):
                    yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return run


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k nearest candidates.

    Both tables have ``vec_id`` and ``embedding``. The score is the cosine in double precision;
    ties go to the smaller id. A query never finds its own id. Vectors that are null, all
    zero or hold null or non-finite parts take no part, and vectors only meet those of
    their own size. Of rows that repeat an id, one is used. Empty tables give no rows.
    """
    clean = [t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id is not null")
             .filter(_usable(F.col("embedding"))).dropDuplicates(["vec_id"]) for t in (queries, candidates)]
    found = _tiles(*clean).mapInArrow(_tile(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every fiftieth vector (by id) in ``embeddings``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
