"""Fixity audit of web archives with Merkle trees.

Each record is hashed. Records are grouped by ranges of their byte offsets, and ranges
by larger ranges, up to one root per archive. Two replicas with equal roots are equal;
where roots differ, only the branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

ARCHIVE_RECORDS = 4096
#: A lowest range covers so many bytes of an archive; each higher one covers FAN_OUT ranges.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def archive_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC response records: ``archive``, ``offset``, ``page_id`` and ``record`` (bytes).

    An archive holds the pages of ARCHIVE_RECORDS consecutive ids in their order. A null
    address or page is empty; pages without id are left out.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    header = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    records = pages.filter("page_id is not null").select(
        F.floor(F.col("page_id") / ARCHIVE_RECORDS).alias("archive"), "page_id",
        F.concat(header, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    earlier = (Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record"))
               .rowsBetween(Window.unboundedPreceding, -1))
    sizes = records.select("*", F.octet_length("record").cast("long").alias("size"))
    return sizes.select("archive", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"), "page_id", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and the SHA-256 ``digest`` of each record; a null record is empty.

    Records at the same offset, which no sound archive has, count as one: the smallest and the
    largest digest and their number are hashed together.
    """
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    cells = records.select("archive", "offset", digest.alias("digest")).groupBy("archive", "offset").agg(
        F.min("digest").alias("digest"), F.max("digest").alias("largest"), F.count(F.lit(1)).alias("n"))
    several = F.sha2(F.concat_ws(":", "digest", "largest", "n"), 256)
    return cells.select("archive", "offset", F.when(F.col("n") == 1, F.col("digest")).otherwise(several).alias("digest"))


def _level(below: DataFrame, span: int) -> DataFrame:
    """Hash the ordered nodes of each range of ``span`` bytes."""
    start = F.col("offset") - F.pmod(F.col("offset"), F.lit(span))
    children = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    listed = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["offset"], c["digest"])), ",")
    return below.groupBy("archive", start.alias("start")).agg(F.sha2(listed, 256).alias("digest")) \
        .withColumnRenamed("start", "offset")


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes that only one replica has, or whose digests differ."""
    a, b = ours.withColumnRenamed("digest", "expected"), theirs.withColumnRenamed("digest", "found")
    return a.join(b, ["archive", "offset"], "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def _within(nodes: DataFrame, ranges: DataFrame, span: int) -> DataFrame:
    """The nodes that lie in one of the ranges of ``span`` bytes."""
    start: Column = F.col("offset") - F.pmod(F.col("offset"), F.lit(span))
    wanted = ranges.select("archive", F.col("offset").alias("start"))
    return nodes.withColumn("start", start).join(wanted, ["archive", "start"], "left_semi").drop("start")


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """The records in which two replicas differ.

    Both tables have ``archive``, ``offset`` and ``record``. Returned are ``archive``, ``offset``, the
    digests ``expected`` (first replica) and ``found`` (second), and ``damage``: changed, missing or added.
    Equal replicas, empty ones included, give no rows.
    """
    trees = [[checkpoint(record_digests(side))] for side in (replica, other)]
    furthest = trees[0][0].unionByName(trees[1][0]).agg(F.max("offset")).first()[0] or 0
    spans = [RANGE_BYTES]
    while spans[-1] <= furthest:
        spans.append(spans[-1] * FAN_OUT)
    for tree in trees:
        for span in spans:
            tree.append(_level(tree[-1], span))
        tree[1:] = [checkpoint(level) for level in tree[1:]]
    differing = _differing(trees[0][-1], trees[1][-1])
    for depth in range(len(spans) - 1, -1, -1):
        ours, theirs = (_within(tree[depth], differing, spans[depth]) for tree in trees)
        differing = _differing(ours, theirs)
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return differing.select("archive", "offset", "expected", "found", damage.alias("damage"))
