"""Language identification with character language models, one per language.

The models are interpolated Kneser-Ney models of order 4, estimated from n-gram counts
that Spark gathers from all labelled documents. N-grams too rare to matter are left out, which
bounds a model's size. The others are packed into 64-bit keys and kept in sorted arrays. A text gets the language whose model needs the
fewest bits per character. A text is rejected if its characters surprise all models far more
than those of the calibration documents in the same language; a text that mixes known languages
isn't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import small
from tillroll.llm.words import text_runs
from tillroll.session import checkpoint

ORDER = 4
#: Least share of its language's characters that an n-gram must end in to be kept: a language has
#: at most 1 / LEAST_SHARE n-grams.
LEAST_SHARE = 2e-6
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Bytes of text whose n-grams a task lists at a time.
COUNTED_BYTES = 1 << 20
#: Share of a language's documents that only calibrates its rejection limit.
CALIBRATION_SHARE = 0.1
#: A language for which that share is fewer documents calibrates with up to half of its documents,
#: and learns from them afterwards.
CALIBRATION_DOCUMENTS = 30
#: Mean and deviation of the bits per character where no document tells.
UNMEASURED = 8.0, 1.0
#: Rejected: worse than the calibration mean by so many standard deviations.
REJECT_DEVIATIONS = 8.0
#: A decision counts as certain as if it rested on so many independent characters at most.
EVIDENCE_CHARACTERS = 50
UNKNOWN = "und"

_BEYOND = re.compile("[\U00010000-\U0010FFFF]")

_MASK = [np.uint64((1 << 16 * k) - 1) for k in range(ORDER)] + [np.uint64(0xFFFFFFFFFFFFFFFF)]


def _letter_table() -> np.ndarray:
    """Each UTF-16 unit's lower-case letter, or 0 for anything that is no letter."""
    out = np.zeros(1 << 16, dtype=np.uint64)
    for code in range(1 << 16):
        if chr(code).isalpha():
            low = chr(code).lower()
            out[code] = ord(low) if len(low) == 1 else code
    # Halves of characters beyond the basic plane; those that are no letters are blanked out before.
    out[0xD800:0xE000] = np.arange(0xD800, 0xE000)
    return out


def _utf16(text: bytes) -> bytes:
    """A text's UTF-16 units, with a space for each character beyond the basic plane that is no letter."""
    found = _BEYOND.sub(lambda m: m[0] if m[0].isalpha() else " ", text.decode("utf-8", "replace"))
    return found.encode("utf-16-le", "surrogatepass")


def _grams(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that end in each character of each text, and the texts' bounds in them.

    Between words and at a text's start stands a single 0. Letters beyond the basic
    plane count as the two halves they are written in.
    """
    texts = [_utf16(data[a:b].tobytes())
             for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    units = letters[np.frombuffer(b"".join(b"\0\0" + t + b"\0\0" for t in texts), dtype=np.uint16)]
    ends = np.append(0, np.cumsum([len(t) // 2 + 2 for t in texts]))
    first = np.zeros(len(units), dtype=bool)
    first[ends[:-1]] = True
    kept = (units != 0) | first
    kept[1:] |= (units[:-1] != 0)
    place = np.append(0, np.cumsum(kept))[ends]
    units, first = units[kept], first[kept]
    gram, shifted = units.copy(), units
    inside = ~first
    for k in range(1, ORDER):
        shifted = np.append(np.uint64(0), shifted[:-1])
        shifted[first] = 0
        gram |= shifted << np.uint64(16 * k)
    bounds = np.append(0, np.cumsum(inside))[place]
    return gram[inside], bounds


class Model(NamedTuple):
    """Natural log-probabilities per language (columns) of all known n-grams.

    For each order from 1 to ORDER: sorted keys with a row of log-probabilities, and sorted
    contexts with a row of log-weights for what was not seen after them. ``mean`` and ``deviation``
    are those of the bits per character of each language's calibration documents.
    """

    languages: list[str]
    keys: list[np.ndarray]
    values: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    mean: tuple[float, ...] = ()
    deviation: tuple[float, ...] = ()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _log_probabilities(model: Model, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """One row per n-gram, one column per language; unseen ones fall back to the next lower order."""
    if order == 0:
        return np.full((len(grams), len(model.languages)), -16 * np.log(2), dtype=np.float32)
    wanted = grams & _MASK[order]
    place, known = _find(model.keys[order - 1], wanted)
    out = model.values[order - 1][place]
    rest = np.flatnonzero(~known)
    if len(rest):
        lower = _log_probabilities(model, grams[rest], order - 1)
        at, seen = _find(model.contexts[order - 1], wanted[rest] >> np.uint64(16))
        out[rest] = lower + np.where(seen[:, None], model.weights[order - 1][at], 0)
    return out


def estimate(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> Model:
    """Interpolated Kneser-Ney models from counts of the highest order's n-grams."""
    n = len(languages)
    counts = {ORDER: (language, gram, count.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):
        lang, key, _ = counts[order + 1]
        pair = np.rec.fromarrays([lang, key & _MASK[order]], names="l,g")
        distinct, continuations = np.unique(pair, return_counts=True)
        counts[order] = distinct.l, distinct.g, continuations.astype(np.float64)
    model = Model(languages, [], [], [], [])
    for order in range(1, ORDER + 1):
        lang, key, c = counts[order]
        keys, contexts = np.unique(key), np.unique(key >> np.uint64(16))
        ones, twos = max(1, (c == 1).sum()), max(1, (c == 2).sum())
        discount = ones / (ones + 2 * twos)
        at = np.searchsorted(contexts, key >> np.uint64(16))
        total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
        np.add.at(total, (at, lang), c)
        np.add.at(kinds, (at, lang), 1)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(_log_probabilities(model, keys, order - 1))
        own = np.zeros((len(keys), n))
        own[np.searchsorted(keys, key), lang] = np.maximum(c - discount, 0) / total[at, lang]
        value = own + weight[np.searchsorted(contexts, keys >> np.uint64(16))] * lower
        model.keys.append(keys)
        model.values.append(np.log(value).astype(np.float32))
        model.contexts.append(contexts)
        model.weights.append(np.log(weight).astype(np.float32))
    return model


def _summed(language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One count per language and n-gram."""
    order = np.lexsort((gram, language))
    language, gram, n = language[order], gram[order], n[order]
    first = np.flatnonzero(np.append(True, (np.diff(language) != 0) | (gram[1:] != gram[:-1]))[:len(gram)])
    return language[first], gram[first], np.add.reduceat(n, first) if len(first) else n


def _count_grams(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, number = _letter_table(), {name: i for i, name in enumerate(languages)}
        none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        held, waiting = [none], 0

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return _summed(*map(np.concatenate, zip(*held, strict=True)))

        def rows(counts) -> pa.RecordBatch:
            language, gram, n = counts
            return pa.record_batch([pa.array(language), pa.array(gram.view(np.int64)), pa.array(n)],
                                   ["language", "gram", "n"])
        for batch in batches:
            labels = np.array([number[x] for x in batch.column(0).to_pylist()], dtype=np.int64)
            for texts in text_runs(batch.column(1), COUNTED_BYTES):
                gram, bounds = _grams(texts.data, texts.bounds, letters)
                owner = np.repeat(labels[texts.first:texts.first + len(bounds) - 1], np.diff(bounds))
                for label in np.unique(owner):
                    key, n = np.unique(gram[owner == label], return_counts=True)
                    held.append((np.full(len(key), label), key, n))
                    waiting += len(key)
                if waiting > HELD_COUNTS:
                    held = [summed()]
                    waiting = len(held[0][0])
                    if waiting > HELD_COUNTS // 2:
                        yield rows(held[0])
                        held, waiting = [none], 0
        yield rows(summed())
    return run


def _score(model):
    """Best language, its certainty, bits per character and number of characters of each text.

    The bits are those of the model that predicts each character best.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = _letter_table(), model.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            columns = [[np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0, np.int64)]]
            for texts in text_runs(batch.column(1)):
                gram, bounds = _grams(texts.data, texts.bounds, letters)
                total, least = np.zeros((len(gram) + 1, len(known.languages))), np.zeros(len(gram) + 1)
                if len(known.languages):
                    values = _log_probabilities(known, gram)
                    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
                    np.cumsum(values.max(axis=1), dtype=np.float64, out=least[1:])
                letter = np.append(0, np.cumsum(gram & _MASK[1] != 0))
                length = np.diff(bounds)
                readable = (np.diff(letter[bounds]) > 0) & (len(known.languages) > 0)
                mean = np.diff(total[bounds], axis=0) / np.maximum(length, 1)[:, None]
                best = mean.max(axis=1, initial=-np.inf)
                odds = np.exp((mean - best[:, None]) * np.minimum(length, EVIDENCE_CHARACTERS)[:, None])
                chosen = mean.argmax(axis=1) if len(known.languages) else np.zeros(len(length), np.int64)
                for column, value in zip(columns, (
                        np.where(readable, chosen, len(names) - 1),
                        np.where(readable, 1 / np.maximum(odds.sum(axis=1), 1), 0.0),
                        np.where(readable, -np.diff(least[bounds]) / np.maximum(length, 1) / np.log(2), 0.0), np.where(readable, length, 0)), strict=True):
                    column.append(value)
            chosen, score, bits, length = map(np.concatenate, columns)
            yield pa.record_batch([batch.column(0), pa.array(names[chosen], pa.string()), pa.array(score),
                                   pa.array(bits), pa.array(length)], ["id", "lang_pred", "score", "bits", "length"])
    return run


_SCORED = "id long, lang_pred string, score double, bits double, length long"


def _gram_counts(rows: DataFrame, languages: list[str]) -> DataFrame:
    """How often each language's documents (lang, text) hold each n-gram."""
    return (rows.mapInArrow(_count_grams(languages), "language long, gram long, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def _estimated(languages: list[str], counts: DataFrame) -> Model | None:
    """Models from the counts of n-grams that are not too rare, or None without any n-gram."""
    totals = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    least = F.array(*[F.lit(totals.get(i, 0) * LEAST_SHARE) for i in range(len(languages))])
    kept = counts.filter(F.col("n") >= least[F.col("language").cast("int")]).toPandas()
    return estimate(languages, kept["language"].to_numpy(), kept["gram"].to_numpy().view(np.uint64), kept["n"].to_numpy())


def _unmeasured(languages: list[str]) -> tuple[tuple[float, ...], tuple[float, ...]]:
    return (UNMEASURED[0],) * len(languages), (UNMEASURED[1],) * len(languages)


def _calibrated(model: Model, rows: DataFrame) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Mean and deviation of the bits per character in each language, from documents (lang, text).

    Only documents whose language is recognised count. As few documents can be alike by chance, no
    deviation is a smaller part of its mean than that within all languages together. A language
    without any such document gets the mean and deviation of the one with the highest limit.
    """
    number = F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang")) - 1
    scored = (rows.select(number.alias("id"), "text")
              .mapInArrow(_score(rows.sparkSession.sparkContext.broadcast(model)), _SCORED).filter("length >= 100")
              .groupBy("id", "lang_pred").agg(F.count("bits").alias("n"), F.avg("bits").alias("mean"),
                                              F.var_pop("bits").alias("variance")).collect())
    own = {r["id"]: r for r in scored if model.languages[r["id"]] == r["lang_pred"]}
    if not own:
        return _unmeasured(model.languages)
    free = sum(r["n"] - 1 for r in own.values())
    part = sum(r["n"] * r["variance"] / r["mean"] ** 2 for r in own.values()) / free if free else (UNMEASURED[1] / UNMEASURED[0]) ** 2
    found = {i: (r["mean"], max(part * r["mean"] ** 2, r["variance"] * r["n"] / max(1, r["n"] - 1)) ** 0.5) for i, r in own.items()}
    widest = max(found.values(), key=lambda f: f[0] + REJECT_DEVIATIONS * f[1])
    mean, deviation = zip(*[found.get(i, widest) for i in range(len(model.languages))], strict=True)
    return mean, deviation


def train(labelled: DataFrame) -> Model:
    """Models from all of ``labelled`` (text, lang).

    Rows without text or language are left out. Which documents calibrate depends only on
    their texts and on how many their language has.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [], [], [], [])
    shares = {x: max(CALIBRATION_SHARE, min(0.5, CALIBRATION_DOCUMENTS / sizes[x])) for x in languages}
    rare = [x for x in languages if shares[x] > CALIBRATION_SHARE]
    share = F.lit(CALIBRATION_SHARE)
    if rare:
        own = F.create_map(*[F.lit(v) for x in rare for v in (x, shares[x])])
        share = F.coalesce(own[F.col("lang")], share)
    calibrates = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    counts = checkpoint(_gram_counts(rows.filter(~calibrates), languages))
    model = _estimated(languages, counts)
    mean, deviation = _calibrated(model, rows.filter(calibrates)) if model else _unmeasured(languages)
    if rare:
        more = _gram_counts(rows.filter(calibrates & F.col("lang").isin(rare)), languages)
        counts = checkpoint(counts.unionByName(more).groupBy("language", "gram").agg(F.sum("n").alias("n")))
        model = _estimated(languages, counts)
    return model._replace(mean=mean, deviation=deviation) if model else Model([], [], [], [], [])


def _rejected(model: Model) -> Column:
    """Too many bits per character for the predicted language.

    Short texts vary more, so they get a wider limit, but never more bits than letters take without a model.
    """
    if not model.languages:
        return F.lit(True)
    place = F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang_pred")).cast("int")
    mean, deviation = (F.get(F.array(*map(F.lit, values)), place - 1) for values in (model.mean, model.deviation))
    spread = deviation * F.greatest(F.lit(1.0), F.sqrt(F.lit(1000.0) / F.greatest("length", F.lit(1))))
    limit = F.least(mean + REJECT_DEVIATIONS * spread, F.lit(16.0))
    return (F.col("lang_pred") == UNKNOWN) | (F.col("bits") > limit)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``bits`` per character, ``rejected``.

    A null text or one without letters gets the language ``und``, score 0, and is rejected.
    Repeated rows stay as they are; other columns are ignored. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return (documents.select(F.col("doc_id").alias("id"), "text").mapInArrow(_score(shared), _SCORED)
            .select(F.col("id").alias("doc_id"), "lang_pred", "score", "bits", _rejected(model).alias("rejected")))


def held_out() -> Column:
    """A fifth of the documents, chosen by id, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with models learnt from those not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents, train(documents.filter(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "bits", "rejected")


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text fits one of the languages in ``lang``, columns as they are."""
    found = identify(documents, train(documents.filter(~held_out())))
    rejected = checkpoint(found.filter("rejected").select("doc_id").distinct())
    return documents.join(small(rejected), "doc_id", "left_anti").select(*documents.columns)
