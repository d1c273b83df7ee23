"""Phrases of two or three words that stand together more often than their parts suggest.

Word sequences of up to three words are counted in shards of text, each as weighted automata, one
for every range of first and second words. The automata of a range are united, which adds up the
counts, and keep the frequent sequences. A phrase's parts are then looked up in the automata of
their own ranges. No count is estimated and no sequence is left out before its counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import automata
from tillroll.llm.tables import small
from tillroll.llm.words import find_words, hash_spans, text_runs
from tillroll.session import scratch_path

LEAST_COUNT = 10
LONGEST = 3
#: A phrase goes when a longer one holds it and has at least this share of its count, in percent.
ABSORBED_PERCENT = 50
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

#: Text of one shard, and of one range of sequences, in bytes.
SHARD_BYTES, RANGE_BYTES = 1 << 22, 1 << 23
#: Ranges in each direction at least, so that small corpora are spread too.
LEAST_SIDE = 4
#: Copies of each range's automaton that share the lookups, as very common words are asked for a lot.
COPIES = 8

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD = bytes(b not in _BREAKS + b" \t" for b in range(256))
_BREAK = bytes(b in _BREAKS for b in range(256))


def _hashes(words: pa.Array) -> np.ndarray:
    """A 32-bit hash of each word, the same in every task; ``words`` are distinct and in byte order."""
    hashes = [hash_spans(run.data, run.bounds[:-1], run.bounds[1:]) if len(run.data) else np.zeros(1, np.uint64)
              for run in text_runs(words)]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]) >> np.uint64(32)


def _ranges(codes: np.ndarray, hashes: np.ndarray, side: int) -> np.ndarray:
    """The range of each sequence (language, then words): a square of first and second words.

    Single words have a row of ranges of their own behind the square.
    """
    hashes = np.append(hashes, np.uint64(0)) * np.uint64(side) >> np.uint64(32)
    hashes = hashes.astype(np.int64)
    first = hashes[codes[:, 1]]
    return np.where(codes[:, 2] < 0, side * side + first, first * side + hashes[codes[:, 2]])


def _with_beginnings(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted sequences, and before them each one without its last place, counted as often as all that begin so."""
    new = np.ones(len(codes), bool)
    new[1:] = np.any(codes[1:, :-1] != codes[:-1, :-1], axis=1)
    at = np.flatnonzero(new)
    total = np.add.reduceat(counts, at) if len(at) else counts
    ended = codes[at, -1] < 0
    counts = counts.copy()
    counts[at[ended]] = total[ended]
    added = codes[at[~ended]]
    added[:, -1] = -1
    return np.insert(codes, at[~ended], added, axis=0), np.insert(counts, at[~ended], total[~ended])


def _sequences(run, languages: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Labels, and the sequence that begins at each word of a run of texts, as long as its piece allows."""
    words = find_words(run, _WORD)
    text = np.repeat(np.arange(len(languages), dtype=np.int32), np.diff(words.first))
    like, number = automata.firsts(words.hash)
    data = run.data.tobytes().lower()
    own = pa.array([data[a:b] for a, b in zip(words.start[like].tolist(), words.end[like].tolist())], pa.binary())
    own = own.cast(pa.string())
    labels = pa.chunked_array([own, languages]).unique()
    labels = labels.take(pc.sort_indices(labels))
    codes = np.full((len(text), LONGEST + 1), -1, np.int32)
    codes[:, 0] = pc.index_in(languages, value_set=labels).to_numpy()[text]
    codes[:, 1] = pc.index_in(own, value_set=labels).to_numpy()[number]
    breaks = np.cumsum(np.frombuffer(data.translate(_BREAK), np.uint8), dtype=np.int32)
    piece = breaks[words.start]
    joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), [False] * LONGEST)
    whole = np.ones(len(text), bool)
    for place in range(2, LONGEST + 1):
        whole &= joined[place - 2:place - 2 + len(text)]
        at = np.flatnonzero(whole)
        codes[at, place] = codes[at + place - 1, 1]
    return labels, codes


def _by_range(codes: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range its sorted sequences, with their beginnings, and their counts."""
    order = np.argsort(numbers)
    found, at = np.unique(numbers[order], return_index=True)
    for number, low, high in zip(found.tolist(), at.tolist(), [*at[1:].tolist(), len(order)]):
        rows = codes[order[low:high]]
        yield number, *_with_beginnings(*automata.sorted_sums(rows, np.ones(len(rows), np.int64)))


def _shard(run, languages: pa.Array, side: int) -> Iterator[tuple[int, automata.Automaton]]:
    """The range and the automaton of each range of a run of texts, each text with its language.

    Ranges are counted one after the other, so that only one has its working arrays in memory.
    """
    labels, codes = _sequences(run, languages)
    hashes = _hashes(labels)
    longer = codes[codes[:, 2] >= 0]
    for number, rows, counts in _by_range(longer, _ranges(longer, hashes, side).astype(np.int32)):
        yield number, automata.build(*automata.renumber(labels, rows), counts)
    del longer
    codes[:, 2:] = -1
    # With the words of a range, their sum for the language.
    for number, rows, counts in _by_range(codes[:, :2], _ranges(codes, hashes, side).astype(np.int32)):
        single = np.full((len(rows), LONGEST + 1), -1, np.int32)
        single[:, :2] = rows
        yield number, automata.build(*automata.renumber(labels, single), counts)


def _shards(side: int):
    """An automaton for each range of each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].fill_null(NO_LANGUAGE)
            for part in text_runs(batch["text"], SHARD_BYTES):
                for number, built in _shard(part, languages[part.first:part.first + len(part.bounds) - 1], side):
                    yield pa.record_batch([pa.array([number], pa.int32()), *automata.to_columns([built])],
                                          ["range", *automata.COLUMNS])
    return run


def _unite(least: int):
    def unite(table: pa.Table) -> pa.Table:
        columns = automata.to_columns([automata.union((automata.from_row(table, i) for i in range(len(table))), least)])
        return pa.table([table["range"][:1], *columns], ["range", *automata.COLUMNS])
    return unite


def frequent_sequences(documents: DataFrame, side: int, least: int = LEAST_COUNT) -> DataFrame:
    """One automaton for each ``range``, with all sequences counted at least ``least`` times.

    A sequence is a language and up to three words of one piece of text. A language alone counts the
    words of its range.
    """
    rows = documents.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    shards = rows.mapInArrow(_shards(side), f"range int, {automata.SCHEMA}")
    return shards.groupBy("range").applyInArrow(_unite(least), f"range int, {automata.SCHEMA}")


_PARTS = "lang string, phrase string, a long, cut int, first boolean, range int, w1 string, w2 string"
_FOUND = "lang string, phrase string, a long, cut int, first boolean, part long"


def _phrases(side: int):
    """Both parts of every cut of every phrase, with the range that counts the part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                automaton = automata.from_row(batch, row)
                codes, counts = automata.sequences(automaton)
                hashes = _hashes(automaton.labels)
                for length in range(2, LONGEST + 1):
                    at = np.flatnonzero((codes >= 0).sum(axis=1) == length + 1)
                    words = [automaton.labels.take(pa.array(codes[at, i])) for i in range(length + 1)]
                    phrase = pc.binary_join_element_wise(*words[1:], " ")
                    for cut in range(1, length):
                        for first, places in ((True, range(1, cut + 1)), (False, range(cut + 1, length + 1))):
                            part = np.full((len(at), LONGEST + 1), -1)
                            part[:, 0] = codes[at, 0]
                            part[:, 1:len(places) + 1] = codes[at][:, list(places)]
                            second = words[places[1]] if len(places) > 1 else pa.nulls(len(at), pa.string())
                            yield pa.record_batch(
                                [words[0], phrase, pa.array(counts[at]), pa.array(np.full(len(at), cut, np.int32)),
                                 pa.array(np.full(len(at), first)), pa.array(_ranges(part, hashes, side).astype(np.int32)),
                                 words[places[0]], second],
                                ["lang", "phrase", "a", "cut", "first", "range", "w1", "w2"])
    return run


def _look_up(parts: pa.Table, ranges: pa.Table) -> pa.Table:
    """The count of each part in the automaton of its range."""
    parts = parts.combine_chunks()
    columns = [parts[c].combine_chunks() for c in ("lang", "w1", "w2")]
    found = automata.weights(automata.from_row(ranges, 0), columns) if len(parts) else np.zeros(0, np.int64)
    return parts.select(["lang", "phrase", "a", "cut", "first"]).append_column("part", pa.array(found))


def _score(first: str, rest: str) -> str:
    """How close a phrase comes to the most its parts allow, in millionths; exact in whole numbers."""
    wide = "decimal(38,0)"
    return f"cast(1000000 as {wide}) * cast(a as {wide}) * cast(a as {wide}) div (cast({first} as {wide}) * cast({rest} as {wide}))"


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line breaks, which phrases
    don't cross. ``a`` counts the phrase, ``l`` and ``r`` the two parts it is weakest between, and ``n``
    all words of the language. A phrase mostly found inside a longer frequent one is left out. Documents
    without a language count as one of their own; null and empty texts have no words. Repeated rows
    count each time, and columns other than ``lang`` and ``text`` are left out.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    side = max(LEAST_SIDE, int(np.ceil(np.sqrt(size / RANGE_BYTES))))
    folder = scratch_path(spark, "phrases")
    frequent_sequences(documents, side, least).write.parquet(folder)
    ranges = spark.read.parquet(folder)

    copy = F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int").alias("copy")
    parts = ranges.mapInArrow(_phrases(side), _PARTS).select("*", copy)
    copies = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    counted = (parts.groupBy("range", "copy").cogroup(copies.groupBy("range", "copy"))
               .applyInArrow(lambda p, r: _look_up(p, r), _FOUND))

    def part(cut: int, first: bool):
        return F.max(F.when((F.col("cut") == cut) & (F.col("first") == first), F.col("part")))

    words = F.split("phrase", " ")
    longer = counted.filter((F.col("cut") == 2) & F.col("first")).select(
        "lang", F.explode(F.array(F.concat_ws(" ", words[0], words[1]), F.concat_ws(" ", words[1], words[2]))).alias("phrase"),
        F.col("a").alias("inside"))
    phrases = (counted.withColumn("inside", F.lit(None).cast("long"))
               .unionByName(longer, allowMissingColumns=True).groupBy("lang", "phrase")
               .agg(F.max("a").alias("a"), F.max("inside").alias("inside"), part(1, True).alias("l1"),
                    part(1, False).alias("r1"), part(2, True).alias("l2"), part(2, False).alias("r2")))
    kept = phrases.filter(F.coalesce(100 * F.col("inside") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))
    scored = kept.withColumns({"s1": F.expr(_score("l1", "r1")), "s2": F.expr(_score("l2", "r2"))})
    later = F.coalesce(F.col("s2") < F.col("s1"), F.lit(False))
    weakest = scored.select("lang", "phrase", "a", *[F.when(later, F.col(f"{c}2")).otherwise(F.col(f"{c}1")).alias(name)
                                                     for c, name in (("l", "l"), ("r", "r"), ("s", "score"))])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = ranges.mapInArrow(_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each language in each range."""
    for batch in batches:
        for row in range(len(batch)):
            automaton = automata.from_row(batch, row)
            codes, counts = automata.sequences(automaton)
            at = np.flatnonzero(codes[:, 1] < 0)
            yield pa.record_batch([automaton.labels.take(pa.array(codes[at, 0])), pa.array(counts[at])], ["lang", "n"])


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
