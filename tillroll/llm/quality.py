"""Score text quality with random-indexing word vectors and a small neural network.

Two rows of tokens describe a text: its words, and the patterns of those words (runs of capitals,
small letters and digits count as one sign each, marks stand for themselves, and a word that
repeats the one before it has a pattern of its own). Every token falls into one of many buckets
with a random index vector. A bucket's vector adds up the index vectors of the tokens seen next to its own,
over the whole corpus. A document is the average of its words' vectors beside the average of its patterns'
vectors. A two-layer network turns that into a probability, calibrated by a temperature on
documents it didn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import NOT_SPACE, Run, find_words, hash_spans, mix, text_runs

BUCKETS = 1 << 17
WIDTH = 32
#: Labelled documents that the network is learnt from, on average. The vectors are learnt from all texts.
SAMPLE_ROWS = 20_000
HIDDEN = 24
EPOCHS = 60
THRESHOLD = 0.3

#: Neighbouring tokens added up at a time.
PIECE = 1 << 16
_SIGNS = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b >= 128 or 97 <= b <= 122 else b for b in range(256))
_REPEATED, _PATTERN = np.uint64(0xA5A5A5A5), np.uint64(0x5A5A5A5A5A5A)


def index_vectors() -> np.ndarray:
    """One sparse random vector of -1, 0 and 1 per bucket."""
    return np.random.default_rng(7).choice(np.array([-1, 0, 1], np.int8), p=[0.1, 0.8, 0.1], size=(BUCKETS, WIDTH))


def tokens(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and of their patterns, and the first word of each text (one more at the end)."""
    words = find_words(run, NOT_SPACE, lower=False)
    signs = np.frombuffer(run.data.tobytes().translate(_SIGNS), np.uint8)
    new = np.ones(len(signs), dtype=bool)
    new[1:] = signs[1:] != signs[:-1]
    new[words.start] = True
    place = np.append(0, np.cumsum(new))
    pattern = hash_spans(signs[new], place[words.start], place[words.end])
    again = np.zeros(len(pattern), dtype=bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.first[:-1] < len(again)]] = False
    pattern = mix(np.where(again, pattern ^ _REPEATED, pattern) ^ _PATTERN)
    return *((h % np.uint64(BUCKETS)).astype(np.int64) for h in (words.hash, pattern)), words.first


def describe(run: Run, vectors: np.ndarray) -> np.ndarray:
    """The network's input for each text of a run; ``vectors`` has one row per dimension."""
    *rows, first = tokens(run)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    sums = [np.bincount(owner, dimension[row], len(count)) for row in rows for dimension in vectors]
    return (np.stack(sums, axis=1) / np.maximum(count, 1)[:, None]).astype(np.float32)


class Network(NamedTuple):
    """Input scaling, two layers and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return _with_one(np.maximum(_with_one((rows - self.mean) / self.scale) @ self.first, 0)) @ self.second


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Network:
    """Learn from four fifths of the rows (by Adam), set the temperature on the rest."""
    random = np.random.default_rng(11)
    order = random.permutation(len(rows))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    mean, scale = rows[used].mean(axis=0), rows[used].std(axis=0) + 1e-3
    weights = [random.normal(0, (2 / rows.shape[1]) ** 0.5, (rows.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    x, y, step = _with_one((rows[used] - mean) / scale), labels[used], 0
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            hidden = _with_one(np.maximum(x[batch] @ weights[0], 0))
            error = (_chance(hidden @ weights[1]) - y[batch]) / len(batch)
            back = np.outer(error, weights[1][:-1]) * (hidden[:, :-1] > 0)
            for w, m, slope in zip(weights, moments, (x[batch].T @ back, hidden.T @ error), strict=True):
                slope = slope + 1e-4 * w
                m[0] += 0.1 * (slope - m[0])
                m[1] += 0.001 * (slope * slope - m[1])
                w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, scale, weights[0], weights[1], 1.0)
    if not len(held):
        return network
    logits, sign = network.logits(rows[held]), 2 * labels[held] - 1
    loss = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.5, 10, 40).tolist()}
    return network._replace(temperature=min(loss, key=loss.get))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors of the tokens next to each bucket's tokens, one row per bucket."""
    index, total = index_vectors(), np.zeros((BUCKETS, WIDTH), dtype=np.int32)

    def add(to: np.ndarray, seen: np.ndarray) -> None:
        order = np.argsort(to, kind="stable")
        to, seen = to[order], seen[order]
        start = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
        total[to[start]] += np.add.reduceat(index[seen], start, axis=0, dtype=np.int32)

    for batch in batches:
        for run in text_runs(batch.column(0)):
            *rows, first = tokens(run)
            same = np.ones(len(rows[0]), dtype=bool)
            same[first[:-1][first[:-1] < len(same)]] = False
            for row in rows:
                left, right = row[:-1][same[1:]], row[1:][same[1:]]
                for i in range(0, len(left), PIECE):
                    add(left[i:i + PIECE], right[i:i + PIECE])
                    add(right[i:i + PIECE], left[i:i + PIECE])
    used = np.flatnonzero(total.any(axis=1))
    sums = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * WIDTH), pa.array(total[used].ravel()))
    yield pa.record_batch([pa.array(used), sums], ["bucket", "vector"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of unit length, one column per bucket, from a column of texts.

    Every task sends at most one row per bucket, and the result has a fixed size. A bucket
    without neighbours keeps its index vector.
    """
    sums = [F.sum(F.col("vector")[k]).alias(f"v{k}") for k in range(WIDTH)]
    rows = texts.mapInArrow(_neighbours, "bucket long, vector array<int>").groupBy("bucket").agg(*sums).toPandas()
    vectors = index_vectors().astype(np.float64)
    vectors[rows["bucket"].to_numpy(dtype=np.int64)] = rows.drop(columns="bucket").to_numpy(dtype=np.float64)
    length = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    return np.ascontiguousarray((vectors / np.maximum(length, 1e-9)).T.astype(np.float32))


def _inputs(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(texts, vectors.value) for texts in text_runs(batch.column(1))]
            if rows:
                yield pa.record_batch([batch.column(0), pa.array(list(np.concatenate(rows)), pa.list_(pa.float32()))],
                                      ["label", "input"])
    return run


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = model.value
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_runs(batch.column(1)):
                scores.append(_chance(network.logits(describe(texts, vectors)) / network.temperature))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])
    return run


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Vectors from all texts, and the network from the labelled ones, sampled down to SAMPLE_ROWS.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Without
    labelled texts every score is one half. A repeated row counts as often as it stands there.
    """
    spark = documents.sparkSession
    labels = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 * max(1.0, labels.count() / SAMPLE_ROWS)
    chosen = labels.filter(draw < 1).select("doc_id", F.col("label").cast("double").alias("label"))
    sample = (documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
              .select("label", "text"))
    vectors = word_vectors(documents.select("text"))
    shared = spark.sparkContext.broadcast(vectors)
    rows = sample.mapInArrow(_inputs(shared), "label double, input array<float>").toPandas()
    width = 2 * WIDTH
    if rows.empty:
        return vectors, Network(np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    inputs, labels = np.array(rows["input"].tolist(), dtype=np.float32), rows["label"].to_numpy()
    order = np.lexsort((labels, *inputs.T))
    return vectors, fit(inputs[order], labels[order])


def score(documents: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(shared), "doc_id long, score double")


def held_out() -> Column:
    """A fifth of the documents, chosen by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text in ``documents``, learnt from ``labels`` of those not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents.filter(~held_out()), spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score",
                                          (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
