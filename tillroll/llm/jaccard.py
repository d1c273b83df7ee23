"""Near-duplicate groups: documents whose sets of word shingles overlap enough.

The shingles of the corpus get one global order, rare ones first. Two sets can only
reach the wanted similarity if they share a shingle among the first few of each, so
only those are shuffled. A small sketch of each set tells how many shingles two sets differ
in at least, which rules out most candidate pairs. For the others the order is cut into
fragments: the overlap of a pair is counted in each fragment by itself, and the counts are summed.

Equal sets count as one node from the start. Within the documents that share a
shingle, each is first compared with a few common partners. Only documents that this
leaves in different groups are compared with one another, so a large group of
near copies costs about one comparison per document, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.slots import may_hold, slot_table
from tillroll.llm.tables import small
from tillroll.llm.words import NOT_SPACE, find_words, mix, shingles, text_runs
from tillroll.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Shingles are counted in 2**BUCKET_BITS groups, so the table of counts has a fixed size.
BUCKET_BITS = 18
FRAGMENT_BITS = 3
#: Common partners that each document is compared with first.
PARTNERS = 2

_LOW_BITS = np.uint64(64 - BUCKET_BITS)
_LOW_MASK = np.uint64((1 << (64 - BUCKET_BITS)) - 1)
_SALT = np.uint64(0xA5A5A5A5A5A5A5A5)


def _count_buckets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                found, _ = shingles(find_words(texts, NOT_SPACE), words)
                np.add.at(counts, (found >> _LOW_BITS).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["bucket", "n"])
    return run


def _bucket_order(texts: DataFrame, words: int) -> np.ndarray:
    """Each bucket's place when buckets are sorted by how many shingles of the corpus they hold."""
    loads = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    counted = texts.mapInArrow(_count_buckets(words), "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        loads[bucket] = n
    order = np.empty(len(loads), dtype=np.uint64)
    order[np.argsort(loads, kind="stable")] = np.arange(len(loads), dtype=np.uint64) << _LOW_BITS
    return order


def _sets(batch: pa.RecordBatch, words: int, order: np.ndarray) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Runs of texts of a batch of (id, text): first row, each text's set, and the sets' hashes.

    A set holds the places of its shingles in the global order, ascending. A place holds a
    shingle's whole hash (its bucket's place, then its other bits), so places are as distinct
    as hashes. Equal sets get equal hashes.
    """
    for texts in text_runs(batch.column(1)):
        found, bounds = shingles(find_words(texts, NOT_SPACE), words)
        places = order[(found >> _LOW_BITS).astype(np.int64)] | (found & _LOW_MASK)
        bounds = bounds.tolist()
        sets = [_distinct(places[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        total = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets) ^ _SALT), dtype=np.uint64))
        ends = np.append(0, np.cumsum([len(s) for s in sets]))
        yield texts.first, sets, mix(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


def _row_key(document_id: str) -> Column:
    """The same for rows that repeat both id and text, and only for those; ids may be null."""
    return F.xxhash64(F.col(document_id).cast("long"), "text").alias("row_key")


def _one_row_each(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One of the rows (with a ``row_key``) for each of the keys, a table of (row_key, n) with n rows each."""
    repeated = checkpoint(keys.filter("n > 1").select("row_key"))
    once = rows.join(small(checkpoint(keys.filter("n = 1").select("row_key"))), "row_key", "left_semi")
    if repeated.isEmpty():
        return once
    return once.unionByName(rows.join(small(repeated), "row_key", "left_semi").dropDuplicates(["row_key"]))


def _sketches(sets: list[np.ndarray]) -> pa.ListArray:
    """Each set's sketch: a bit or two per shingle, a power of two of them, as 64-bit numbers.

    Every shingle flips one bit. Shingles that two sets share flip the same bits in both, so two
    sketches differ in at most as many bits as there are shingles in only one of the sets.
    """
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    bits = 1 << np.ceil(np.log2(np.maximum(lengths, 64))).astype(np.int64)
    bounds = np.append(0, np.cumsum(bits))
    places = np.concatenate(sets)
    bit = (places & np.repeat(bits - 1, lengths).astype(np.uint64)).astype(np.int64) + np.repeat(bounds[:-1], lengths)
    out = np.zeros(bounds[-1] // 8, np.uint8)
    np.bitwise_xor.at(out, bit >> 3, np.left_shift(1, bit & 7).astype(np.uint8))
    return pa.ListArray.from_arrays(pa.array((bounds // 64).astype(np.int32)), pa.array(out.view(np.int64)))


def _describe(words: int, order):
    """Size, hash and sketch of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches = [], [np.zeros(0, np.int64)], [pa.array([], pa.list_(pa.int64()))]
            for _, sets, hashes in _sets(batch, words, order.value):
                sizes += map(len, sets)
                nodes.append(hashes)
                sketches.append(_sketches(sets))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.concatenate(nodes)),
                                   batch.column(2), pa.concat_arrays(sketches)], ["id", "n", "node", "row_key", "sketch"])
    return run


def _prefixes(words: int, percent: int, order, wanted=None):
    """The first places of each set: sets that are similar enough share at least one of these.

    ``later`` counts the places from this one on, itself included. A filter of ``wanted`` places leaves
    out most others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for _, sets, hashes in _sets(batch, words, order.value):
                keys, nodes, sizes, later = [], [], [], []
                for s, node in zip(sets, hashes.tolist(), strict=True):
                    if len(s) and node not in seen:
                        seen.add(node)
                        keys.append(s[:len(s) - -(-percent * len(s) // 100) + 1])
                        nodes.append(node)
                        sizes.append(len(s))
                        later.append(np.arange(len(s), len(s) - len(keys[-1]), -1, dtype=np.int32))
                if keys:
                    lengths, places = [len(k) for k in keys], np.concatenate(keys)
                    kept = slice(None) if wanted is None else may_hold(wanted.value, places)
                    yield pa.record_batch([pa.array(places.view(np.int64)[kept]),
                                           pa.array(np.repeat(np.array(nodes, np.int64), lengths)[kept]),
                                           pa.array(np.repeat(np.array(sizes, np.int32), lengths)[kept]),
                                           pa.array(np.concatenate(later)[kept])], ["key", "node", "n", "later"])
    return run


def _fragments(words: int, order):
    """Each set cut into fragments of the global order, one row per fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, hashes in _sets(batch, words, order.value):
                places = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                part = (places >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int32)
                starts = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(part) != 0))[:len(places)])
                bounds = np.append(starts, len(places)).astype(np.int32)
                yield pa.record_batch([pa.array(hashes[owner[starts]]), pa.array(part[starts]),
                                       pa.ListArray.from_arrays(pa.array(bounds), pa.array(places.view(np.int64)))],
                                      ["node", "part", "places"])
    return run


def _possible(percent: int) -> Column:
    """Whether two sets can be similar enough if this is the first place they share.

    The overlap is at most what either set still has from here on.
    """
    most = F.least("later", "other_later")
    return (F.col("node") != F.col("other")) & (most * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent)


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a < b, from rows of (node, n, other, other_n)."""
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
                      (F.col("n") + F.col("other_n")).alias("sizes")).distinct()


def _with_partners(shared: DataFrame, percent: int) -> DataFrame:
    """Each document with the few partners that all documents under the same shingle get.

    Partners are the documents with the largest part of their shingles in common with
    others: the copies that were changed least.
    """
    common = shared.groupBy("node").agg((F.count(F.lit(1)) / F.first("n")).alias("common"))
    shared = shared.join(common, "node")
    partners = shared.groupBy("key").agg(*[
        F.max(F.struct("common", F.col("node").bitwiseXOR(F.lit(0x5DEECE66D * r)).alias("x"), "node", "n", "later"))
        .alias(f"p{r}")
        for r in range(PARTNERS)])
    chosen = F.explode(F.array_distinct(F.array(*[F.struct(f"p{r}.node", f"p{r}.n", f"p{r}.later")
                                                     for r in range(PARTNERS)])))
    met = (shared.join(partners, "key").select("node", "n", "later", chosen.alias("p"))
           .select("node", "n", "later", F.col("p.node").alias("other"), F.col("p.n").alias("other_n"),
                   F.col("p.later").alias("other_later")))
    return _pairs(met.filter(_possible(percent)))


def _across_groups(shared: DataFrame, groups: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Pairs under a common shingle that are still in different groups and were not compared yet."""
    placed = (shared.join(groups, "node", "left")
              .select("key", "node", "n", "later", F.coalesce("component", "node").alias("g")))
    mixed = placed.groupBy("key").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).filter("lo < hi").select("key")
    placed = checkpoint(placed.join(mixed, "key", "left_semi"))
    other = placed.select("key", F.col("node").alias("other"), F.col("n").alias("other_n"),
                          F.col("later").alias("other_later"), F.col("g").alias("h"))
    met = placed.join(other, "key").filter((F.col("node") < F.col("other")) & (F.col("g") != F.col("h")) & _possible(percent))
    return _pairs(met).join(tested, ["a", "b"], "left_anti")


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _least_difference(x: Column, y: Column) -> Column:
    """How many bits two sketches differ in, after the longer one is folded to the length of the other."""
    short, long = F.when(F.size(x) <= F.size(y), x).otherwise(y), F.when(F.size(x) <= F.size(y), y).otherwise(x)

    def differing(number: Column, i: Column) -> Column:
        return F.bit_count(F.aggregate(F.sequence(i, F.size(long) - 1, F.size(short)), number,
                                       lambda bits, j: bits.bitwiseXOR(F.get(long, j))))
    return F.aggregate(F.transform(short, differing), F.lit(0), lambda total, n: total + n)


def _not_ruled_out(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches are close enough for the wanted similarity."""
    sketches = checkpoint(described.select("node", "sketch").join(_nodes(pairs), "node", "left_semi").dropDuplicates(["node"]))
    sketched = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a")
                .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b"))
    # The overlap is at most half of what the sizes leave after the shingles in only one of the sets.
    shared = F.col("sizes") - _least_difference(F.col("x"), F.col("y"))
    return checkpoint(sketched.filter(shared * (100 + percent) >= F.col("sizes") * (2 * percent)).select("a", "b", "sizes"))


def _links(texts: DataFrame, described: DataFrame, pairs: DataFrame, words: int, percent: int, order) -> DataFrame:
    """The pairs that are similar enough: overlaps counted per fragment, then summed per pair."""
    pairs = _not_ruled_out(pairs, described, percent)
    nodes = _nodes(pairs)
    keys = checkpoint(described.join(nodes, "node", "left_semi").groupBy("node", "row_key").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("node").agg(F.min(F.struct("n", "row_key")).alias("k")).select("k.row_key", "k.n"))
    wanted = _one_row_each(texts.select("id", "text", _row_key("id")), keys).select("id", "text")
    fragments = checkpoint(wanted.mapInArrow(_fragments(words, order), "node long, part int, places array<long>"))
    first = fragments.select(F.col("node").alias("a"), "part", F.col("places").alias("x"))
    second = fragments.select(F.col("node").alias("b"), "part", F.col("places").alias("y"))
    second = second.join(small(checkpoint(pairs.select("b").distinct())), "b", "left_semi")
    overlaps = (first.join(small(pairs), "a").join(second, ["b", "part"])
                .select("a", "b", "sizes", F.size(F.array_intersect("x", "y")).alias("overlap")))
    return checkpoint(overlaps.groupBy("a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
                      .filter(F.col("overlap") * 100 >= (F.col("sizes") - F.col("overlap")) * percent).select("a", "b"))


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per row of ``texts`` (id, text): id, n, row_key, and its group g, or null for an empty set."""
    order = texts.sparkSession.sparkContext.broadcast(_bucket_order(texts, words))
    described = checkpoint(texts.select("id", "text", _row_key("id"))
                           .mapInArrow(_describe(words, order), "id long, n long, node long, row_key long, sketch array<long>"))

    columns = "key long, node long, n int, later int"
    prefixes = texts.mapInArrow(_prefixes(words, percent, order), columns)
    repeated = checkpoint(prefixes.groupBy("key").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("key"))
    # Most places stand in one set only. They go before the shuffle, and the join drops what is left of them.
    wanted = texts.sparkSession.sparkContext.broadcast(slot_table(repeated))
    likely = texts.mapInArrow(_prefixes(words, percent, order, wanted), columns)
    shared = checkpoint(likely.join(small(repeated), "key", "left_semi").distinct())

    pairs = checkpoint(_with_partners(shared, percent))
    links = _links(texts, described, pairs, words, percent, order)
    groups = connected_components(links)
    rest = checkpoint(_across_groups(shared, groups, pairs, percent))
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_links(texts, described, rest, words, percent, order)))

    placed = (described.filter("n > 0").join(groups, "node", "left")
              .select("id", "n", "row_key", F.coalesce("component", "node").alias("g")))
    return placed.unionByName(described.filter("n = 0").select("id", "n", "row_key", F.lit(None).cast("long").alias("g")))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Texts are lower-cased (A-Z) and split at ASCII white space. A document's set holds its
    distinct runs of ``words`` words, or its whole sequence if it is shorter. Documents
    are linked when the shared shingles are at least ``percent`` per cent of the union;
    ``component_id`` is the smallest id reachable by links. A null text or one without words has
    an empty set and links with nothing. Repeated rows and ids stay as they are; an empty
    table gives an empty one. Other columns are ignored. Sets and rows are compared by 64-bit hashes.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = _grouped(texts, words, percent)
    placed = rows.filter("g is not null")
    least = placed.groupBy("g").agg(F.min("id").alias("component_id"))
    out = placed.join(least, "g").select("id", "n", "component_id")
    empty = rows.filter("g is null").select("id", "n", F.col("id").alias("component_id"))
    return out.unionByName(empty).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in a folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, a row with the smallest id stays.

    Columns stay as they are. Only texts decide what is a copy: one row of each group stays even if
    its id is null or also stands at another text. A document without words has no copies and stays.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = checkpoint(_grouped(texts, SHINGLE_WORDS, SIMILARITY_PERCENT))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", "n")).alias("k")
    kept = (rows.filter("g is not null").groupBy("g", "id", "row_key").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("g").agg(first).select("k.row_key", "k.n"))
    empty = rows.filter("g is null").select("row_key", F.lit(1).cast("long").alias("n")).distinct()
    found = documents.select(F.struct("*").alias("row"), _row_key("doc_id"))
    return _one_row_each(found, kept.unionByName(empty)).select("row.*")
