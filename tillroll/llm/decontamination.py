"""Find benchmark passages in documents with an FM-index per shard of the training data.

The phrases are windows of consecutive benchmark words. A shard is a run of documents in
one task. Words that occur in no phrase can't be part of an occurrence, so they cut a
document into stretches, and only stretches as long as the shortest phrase are indexed.
Phrases are searched backwards through the index, and the places found are merged into
spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.tables import small
from tillroll.llm.words import ALPHANUMERIC, find_words, text_runs
from tillroll.session import checkpoint

WINDOW_WORDS = 10
#: Benchmark items without an id are numbered from here while they are searched for.
NAMELESS, NAMELESS_ITEMS = -1 << 63, 1 << 40
#: Benchmark words held in memory at once; larger benchmarks are searched block after block.
BLOCK_WORDS = 2_000_000
#: A shard is indexed when its stretches hold so many words.
SHARD_WORDS = 500_000
#: It is also indexed when so many bytes of text were read for it.
SHARD_BYTES = 64 << 20

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases(NamedTuple):
    """Vocabulary (ascending word hashes), and per phrase length the phrases and their items."""

    vocabulary: np.ndarray
    windows: list[tuple[np.ndarray, np.ndarray]]


def _phrases(items: list[tuple[int, np.ndarray]], size: int) -> Phrases:
    vocabulary = np.unique(np.concatenate([h for _, h in items]))
    by_length: dict[int, list] = {}
    for item, hashes in items:
        symbols = np.searchsorted(vocabulary, hashes) + 1
        length = min(size, len(symbols))
        windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
        by_length.setdefault(length, []).append((windows, np.full(len(windows), item)))
    return Phrases(vocabulary, [(np.concatenate([w for w, _ in parts]), np.concatenate([i for _, i in parts]))
                                for parts in by_length.values()])


def phrase_blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    """The windows of all items, in blocks of bounded size; items without an id get numbers from NAMELESS on."""
    items, total, nameless = [], 0, NAMELESS
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        for run in text_runs(pa.array([text], pa.string())):
            hashes = find_words(run, ALPHANUMERIC).hash
            if len(hashes):
                items.append((nameless if item is None else item, hashes))
                nameless += item is None
                total += len(hashes)
        if total >= BLOCK_WORDS:
            yield _phrases(items, size)
            items, total = [], 0
    if items:
        yield _phrases(items, size)


class Shard:
    """Stretches of known words gathered from documents, to be indexed together."""

    def __init__(self, phrases: Phrases) -> None:
        self.phrases = phrases
        self.shortest = min((w.shape[1] for w, _ in phrases.windows), default=1)
        self.symbols: list[np.ndarray] = []
        self.owner: list[np.ndarray] = []
        self.word: list[np.ndarray] = []
        self.size = 0

    def add(self, first_row: int, first: np.ndarray, hashes: np.ndarray) -> None:
        """Add the words of consecutive documents; ``first`` bounds each document's words."""
        vocabulary = self.phrases.vocabulary
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts = np.flatnonzero(known & np.append(True, ~known[:-1] | (owner[1:] != owner[:-1]))[:len(known)])
        ends = np.flatnonzero(known & np.append(~known[1:] | (owner[1:] != owner[:-1]), True)[-len(known):]) + 1
        long = ends - starts >= self.shortest
        starts, lengths = starts[long], (ends - starts)[long]
        if not len(starts):
            return
        bounds = np.append(0, np.cumsum(lengths + 1))
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, lengths + 1)
        symbols = place[np.minimum(at, len(place) - 1)] + 1
        symbols[bounds[1:] - 1] = 0
        at_owner = np.repeat(owner[starts], lengths + 1)
        self.symbols.append(symbols)
        self.owner.append(at_owner + first_row)
        self.word.append(at - first[at_owner])
        self.size += len(symbols)

    def search(self) -> tuple[np.ndarray, ...]:
        """Rows, first words, word counts and items of all occurrences."""
        found = [(np.zeros(0, np.int64),) * 4]
        if self.size:
            symbols, owner, word = map(np.concatenate, (self.symbols, self.owner, self.word))
            index = FMIndex(symbols, len(self.phrases.vocabulary))
            for windows, items in self.phrases.windows:
                pattern, place = index.search(windows)
                found.append((owner[place], word[place], np.full(len(place), windows.shape[1]), items[pattern]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """The union of spans, ascending."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), reach[last].tolist(), strict=True)]


def _shard_rows(shard: Shard, batches: list[pa.RecordBatch], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The shard's batches of (id, text, spans, items) with what was found added, and word counts."""
    row, start, length, item = shard.search()
    order = np.argsort(row, kind="stable")
    row, start, end, item = row[order], start[order], (start + length)[order], item[order]
    first = 0
    for batch, n_words in zip(batches, counts, strict=True):
        spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
        low, high = np.searchsorted(row, [first, first + len(batch)])
        hit, bounds = np.unique(row[low:high], return_index=True)
        for r, a, b in zip(hit - first, bounds + low, np.append(bounds, high - low)[1:] + low, strict=True):
            spans[r] = _merged(np.append(start[a:b], np.array([s["start"] for s in spans[r]], np.int64)),
                               np.append(end[a:b], np.array([s["end"] for s in spans[r]], np.int64)))
            items[r] = sorted({*items[r], *item[a:b].tolist()})
        yield pa.record_batch([batch["id"], batch["text"], pa.array(n_words, pa.int64()), pa.array(spans, _SPANS),
                               pa.array(items, pa.list_(pa.int64()))], ["id", "text", "n_words", "spans", "items"])
        first += len(batch)


def _search(phrases, keep_text: bool):
    """Add the spans and items of one block of phrases to each row of (id, text, spans, items)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, counts, rows, read = Shard(phrases.value), [], [], 0, 0
        for batch in batches:
            lengths = [np.zeros(0, np.int64)]
            for texts in text_runs(batch["text"]):
                words = find_words(texts, ALPHANUMERIC)
                shard.add(rows + texts.first, words.first, words.hash)
                lengths.append(np.diff(words.first))
                read += len(texts.data)
            counts.append(np.concatenate(lengths))
            waiting.append(batch if keep_text else batch.set_column(1, "text", pa.nulls(len(batch), pa.string())))
            rows += len(batch)
            if shard.size >= SHARD_WORDS or read >= SHARD_BYTES:
                yield from _shard_rows(shard, waiting, counts)
                shard, waiting, counts, rows, read = Shard(phrases.value), [], [], 0, 0
        yield from _shard_rows(shard, waiting, counts)
    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and characters beyond ASCII. A
    phrase is ``size`` consecutive words of a benchmark item, or all of a shorter one.
    ``spans`` holds the places of phrases, merged, as word positions (end exclusive);
    ``items`` the ids of the items they come from, ascending, with a null for each item without
    one. A null text has no words; items without words hold no phrase; repeated rows stay as they are. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    none = F.array()
    found = documents.select(
        F.col("doc_id").alias("id"), "text", F.lit(0).cast("long").alias("n_words"),
        none.cast("array<struct<start:long,end:long>>").alias("spans"), none.cast("array<long>").alias("items"))
    blocks = [spark.sparkContext.broadcast(b) for b in phrase_blocks(benchmark, size)]
    blocks = blocks or [spark.sparkContext.broadcast(Phrases(np.zeros(1, np.uint64), []))]
    schema = "id long, text string, n_words long, spans array<struct<start:long,end:long>>, items array<long>"
    for number, block in enumerate(blocks, 1):
        found = found.select("id", "text", "spans", "items").mapInArrow(_search(block, number < len(blocks)), schema)
    named = F.transform("items", lambda i: F.when(i >= NAMELESS + NAMELESS_ITEMS, i))
    return found.select(F.col("id").alias("doc_id"), "n_words", "spans", named.alias("items"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in ``documents`` comes from items of ``benchmark``.

    Per document: its words, the words inside benchmark passages, the number of items found,
    a digest of their ids (sorted as strings, comma-joined), and whether any were found.
    """
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns as they are."""
    hit = checkpoint(find_passages(documents, benchmark).filter(F.size("spans") > 0).select("doc_id").distinct())
    return documents.join(small(hit), "doc_id", "left_anti").select(*documents.columns)
