"""Largest inner products, found exactly by eliminating candidates with a table of pivot distances.

Vectors are turned into whole numbers. One more coordinate puts all candidates on a sphere, where a
larger inner product with a query means a smaller angle to it. The angles of every candidate to a few
pivots are worked out beforehand. By the triangle inequality, the angle between a query and a
candidate is at least the largest difference of their angles to any pivot, which bounds the inner
product from above. A query meets the candidates in the order of that bound and stops as soon as the
next bound lies below what it has found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
QUERY_EVERY = 100
#: Vectors become whole numbers in steps of one part in this many.
STEPS = 1024
PIVOTS = 64
#: The pivots are chosen among about this many vectors.
SAMPLE_ROWS = 4096
CANDIDATE_ROWS, QUERY_ROWS = 8192, 16384

#: Angles are kept in steps of 1e-4; a difference of two of them is off by one step at most.
_ANGLE, _SLACK = 10_000, 2e-4
_CHUNK = 256


class Pivots(NamedTuple):
    """Pivots of one vector length, as whole numbers, the radius of the sphere, and vectors to start from."""

    vectors: np.ndarray
    radius: float
    start_ids: np.ndarray
    start: np.ndarray


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _clean(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (whole numbers), one row an id: of repeated ids, the smallest vector."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id is not null")
    return (rows.filter(_usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", _whole(F.col("embedding")).alias("vector")))


def _height(rows: np.ndarray, radius: float) -> np.ndarray:
    """The added coordinate that gives each vector the sphere's radius."""
    return np.sqrt(np.maximum(0, radius * radius - (rows * rows).sum(axis=1)))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.rint(np.arccos(np.clip(cosines, -1, 1)) * _ANGLE).astype(np.int16)


def _candidate_angles(rows: np.ndarray, pivots: Pivots) -> np.ndarray:
    height = np.outer(_height(rows, pivots.radius), _height(pivots.vectors, pivots.radius))
    return _angles((rows @ pivots.vectors.T + height) / max(pivots.radius ** 2, 1))


def _query_angles(rows: np.ndarray, pivots: Pivots) -> np.ndarray:
    length = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return _angles(rows @ pivots.vectors.T / np.maximum(length * pivots.radius, 1))


def _spread(rows: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other: each next one is the farthest from those taken before."""
    taken = [0]
    gap = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(taken) < count and gap.max() > 0:
        taken.append(int(gap.argmax()))
        gap = np.minimum(gap, ((rows - rows[taken[-1]]) ** 2).sum(axis=1))
    return rows[taken]


def choose_pivots(candidates: DataFrame, rows: int, count: int = PIVOTS) -> dict[int, Pivots]:
    """Pivots for each vector length, from about SAMPLE_ROWS vectors chosen by the hash of their id."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = {r[0]: r[1] for r in candidates.groupBy(F.size("vector")).agg(F.max(square)).collect()}
    part = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = candidates.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(part * (1 << 30))).collect()
    found = {}
    for size, square_length in longest.items():
        chosen = sorted((r["vec_id"], r["vector"]) for r in sample if len(r["vector"]) == size)
        start = np.array([v for _, v in chosen], dtype=np.int64).reshape(-1, size)
        vectors = start.astype(np.float64)
        # The radius is rounded up, as lengths are worked out in doubles.
        radius = float(np.sqrt(square_length) * (1 + 1e-12))
        found[size] = Pivots(_spread(vectors, count) if len(vectors) else vectors, radius,
                             np.array([i for i, _ in chosen], dtype=np.int64), start)
    return found


def _pivot_table(pivots: dict[int, Pivots]):
    """Add the angles to the pivots to batches of candidates."""
    def run(batches):
        for batch in batches:
            angles: list = [None] * len(batch)
            lengths = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                rows = batch["vector"].take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                for i, row in zip(at.tolist(), _candidate_angles(rows, pivots[int(size)])):
                    angles[i] = row
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(angles, pa.list_(pa.int16()))],
                                  ["vec_id", "vector", "angles"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(pivots: dict[int, Pivots], k: int):
    def rows_of(column: pa.ChunkedArray, size: int, kind) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(candidates):
            size = len(queries["vector"][0])
            known = pivots[size]
            asked, given = rows_of(queries["vector"], size, np.int64), rows_of(candidates["vector"], size, np.int64)
            ids = candidates["vec_id"].to_numpy()
            table = np.ascontiguousarray(rows_of(candidates["angles"], len(known.vectors), np.int16).T)
            wide = asked.astype(np.float64)
            length = np.sqrt((wide * wide).sum(axis=1))
            if length.max() * known.radius >= 2.0 ** 63:
                raise OverflowError("inner products of these vectors need more than 64 bits")
            for query, own, vector, angles in zip(queries["vec_id"].to_pylist(), length, asked, _query_angles(wide, known)):
                others = known.start[known.start_ids != query]
                # A query's k-th best score among the vectors to start from can only be too low.
                floor = np.sort(others @ vector)[-k] if len(others) >= k else -np.inf
                gap = np.abs(table - angles[:, None]).max(axis=0, initial=0) / _ANGLE
                bound = own * known.radius * np.cos(np.maximum(0, gap - _SLACK))
                bound += 1 + np.abs(bound) * 1e-9
                left = np.flatnonzero((bound >= floor) & (ids != query))
                left = left[np.argsort(-bound[left])]
                best_ids, best = ids[:0], np.zeros(0, np.int64)
                for start in range(0, len(left), _CHUNK):
                    part = left[start:start + _CHUNK]
                    if len(best) == k and bound[part[0]] < best[-1]:
                        break
                    scores, names = np.append(best, given[part] @ vector), np.append(best_ids, ids[part])
                    order = _best(scores, names, k)
                    best, best_ids = scores[order], names[order]
                found += [(query, i, s) for i, s in zip(best_ids.tolist(), best.tolist()) if s >= floor]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return search


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k highest inner products.

    Both tables have ``vec_id`` and ``embedding``; other columns are left out. Each part x of a vector
    counts as floor(1024 * x). Ties go to the smaller id, and a query never finds its own id. Rows
    without an id, and vectors that are null or hold null or non-finite parts, take no part; vectors
    only meet those of their own length. Of rows that repeat an id, the smallest vector is used. A score
    beyond 64 bits is an error.

    Queries and candidates are dealt into blocks of bounded size, and every pair of blocks is a group
    of its own, so no task reads a whole table.
    """
    asked, given = _clean(queries), _clean(candidates)
    counts = [max(1, t.select("vec_id").distinct().count()) for t in (queries, candidates)]
    query_blocks, blocks = -(-counts[0] // QUERY_ROWS), -(-counts[1] // CANDIDATE_ROWS)
    pivots = choose_pivots(given, counts[1])
    table = given.mapInArrow(_pivot_table(pivots), "vec_id long, vector array<long>, angles array<short>")

    def dealt(rows: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(own)).cast("int")
        return rows.select(F.size("vector").alias("size"), block.alias(names[0]),
                           F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]), "*")

    keys = ["size", "query_block", "block"]
    known = asked.filter(F.size("vector").isin(list(pivots))) if pivots else asked.limit(0)
    pairs = (dealt(known, query_blocks, blocks, ("query_block", "block")).groupBy(*keys)
             .cogroup(dealt(table, blocks, query_blocks, ("block", "query_block")).groupBy(*keys)))
    found = pairs.applyInArrow(_search(pivots, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The highest inner products of every hundredth vector (by id) in ``embeddings`` with the others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return largest_products(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
