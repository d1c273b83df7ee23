"""Largest inner products, phrases and aligned tokenizers against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from made_documents import make, prose
from tillroll.llm import alignment, automata, phrases, pivots

VECTORS = "vec_id long, embedding array<float>, score int, angles string"


def best_products(rows: dict[int, list[float]], every: int, k: int) -> list[tuple]:
    whole = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v in rows.items()}
    found = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("count", [0, 1, 6, 600])
def test_products_equal_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(pivots, "CANDIDATE_ROWS", 150)
    draw = np.random.default_rng(count)
    centres = draw.normal(size=(7, 12))
    rows = {i: (centres[i % 7] * draw.uniform(0.1, 3) + draw.normal(size=12) * 0.2).tolist() for i in range(count)}
    rows |= {i: rows[3] for i in (100, 200, 205) if i in rows} | ({400: [0.0] * 12} if 400 in rows else {})
    odd = [(None, [1.0] * 12), (901, None), (902, [float("nan")] * 12), (903, [None] + [9.0] * 11), (904, [float("inf")] * 12)]
    repeated = [(5, rows[5])] * 3 if count > 5 else []
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in [*rows.items(), *odd, *repeated]], VECTORS)
    found = pivots.largest_products(table.filter("vec_id % 100 = 0"), table).collect()
    assert sorted(tuple(r) for r in found) == best_products(rows, 100, 10)


def test_products_beyond_64_bits_are_an_error(spark):
    table = spark.createDataFrame([(i, [1e12, 1e12], 1, "x") for i in range(3)], VECTORS)
    with pytest.raises(Exception, match="64 bits"):
        pivots.largest_products(table, table).collect()


def strongest_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    count, total = Counter(), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inside = defaultdict(int)
    for p, a in frequent.items():
        if len(p) == 4:
            for part in (p[:3], (p[0], *p[2:])):
                inside[part] = max(inside[part], a)
    found = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if 100 * inside[(lang, *words)] >= 50 * a:
            continue
        cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
        score, k = min((10 ** 6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1))


def test_phrases_equal_brute_force(make, monkeypatch):
    draw = random.Random(4)
    words = ["a", "B", "b", "é", "É", "new", "York", "of", "the", "xx-1"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))).replace(" of", draw.choice([" of", ", of", "\tof", "\nof"]))
             for _ in range(300)]
    texts += [None, "", " \t", "..!", "a " * 5000, "a" * 20000, *[texts[0]] * 20]
    langs = [draw.choice(["en", "fr", None, ""]) for _ in texts]
    found = phrases.collocations(make(texts, langs), top=40)
    assert sorted(tuple(r) for r in found.collect()) == strongest_phrases(list(zip(langs, texts)), 10, 40)
    assert phrases.collocations(make([])).collect() == []


def test_counting_phrases_takes_little_memory_for_each_byte_of_text():
    # Made-up words, some of them very common.
    words = np.random.default_rng(5).zipf(1.3, 300_000) % 20_000
    text = " ".join(f"w{w}" for w in words.tolist())
    batch = pa.record_batch([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    tracemalloc.start()
    try:
        ranges = [found["range"][0].as_py() for found in phrases._shards(8)(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(ranges) == list(range(8 * 8 + 8))
    assert peak < 40 * len(text)


def test_automata_keep_and_add_counts():
    draw = np.random.default_rng(1)
    expected, built = Counter(), []
    for labels in ("abcde", "cdefgh", "xyz"):
        codes = draw.integers(0, len(labels), size=(400, 3))
        codes[np.arange(400) % 3 == 0, 2] = -1
        built.append(automata.build(pa.array(list(labels)), *automata.sorted_sums(codes, np.ones(400, np.int64))))
        expected.update(tuple(labels[c] for c in row if c >= 0) for row in codes)
    whole = automata.from_row(pa.table(automata.to_columns([automata.union(built)]), automata.COLUMNS), 0)
    codes, counts = automata.sequences(whole)
    names = whole.labels.to_pylist()
    assert {tuple(names[c] for c in row if c >= 0): n for row, n in zip(codes, counts)} == expected
    asked = [*expected, ("a",), ("a", "x"), ("?",)]
    columns = [pa.array([s[i] if i < len(s) else None for s in asked], pa.string()) for i in range(3)]
    assert automata.weights(whole, columns).tolist() == [expected[s] for s in asked]


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_first_places_of_distinct_values(count):
    values = np.random.default_rng(count).integers(0, 300, count).astype(np.uint64)
    _, first, number = np.unique(values, return_index=True, return_inverse=True)
    found = automata.firsts(values)
    assert (found[0].tolist(), found[1].tolist()) == (first.tolist(), number.tolist())


def test_a_word_has_one_hash_among_any_others():
    words = ["", "a", "b" * 400_000, "c", "é"]
    alone = {w: phrases._hashes(pa.array([w])).tolist() for w in words}
    assert phrases._hashes(pa.array(words)).tolist() == [h for w in words for h in alone[w]]
    assert phrases._hashes(pa.array(["0", *words])[1:4]).tolist() == [h for w in words[:3] for h in alone[w]]
    assert len(set(map(str, alone.values()))) == len(words) and phrases._hashes(pa.array([], pa.string())).tolist() == []


def test_equal_endings_are_kept_once():
    codes = np.array([[first, 4, 5] for first in range(4)])
    built = automata.build(pa.array(list("abcdef")), codes, np.full(4, 7))
    assert [len(level.label) for level in built.levels] == [4, 1, 1]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_groups(size):
    draw = random.Random(size)
    for _ in range(60):
        last = draw.randint(1, 60)
        a, b = (np.array(sorted({*draw.sample(range(1, last + 1), draw.randint(1, last)), last})) for _ in range(2))
        common = sorted(set(a.tolist()) & set(b.tolist()))
        groups = alignment.groups(a, b, size)
        assert [g.tolist() for g in groups] == [np.searchsorted(common, x).tolist() for x in (a, b)]


def aligned(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    byte_tokens, piece_tokens = (side.tokens for side in (alignment.byte_side(alignment.read_vocabularies(folder)[0]),
                                                          alignment.piece_side(alignment.read_vocabularies(folder)[1])))
    groups, documents = [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        found: list[tuple[list, list]] = []
        if text and b"".join(piece_tokens[i] or b"" for i in b) == (" " + text).encode():
            ends_a = np.cumsum([len(byte_tokens[i]) for i in a]).tolist()
            ends_b = np.cumsum([len(piece_tokens[i]) for i in b]).tolist()
            start = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                found.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
                start = end
        groups.append(found)
        documents.update({(x, y) for xs, ys in found for x in xs for y in ys})
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    rows = []
    for i, found in enumerate(groups):
        links = [(x, y) for xs, ys in found for x in xs for y in ys]
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in found)
        rows.append((i, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
                     sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
                     hashlib.sha256(written.encode()).hexdigest() if found else ""))
    return rows


def test_alignment_equals_brute_force(make):
    texts = [prose(i, 40, lang) for i in range(20) for lang in ("en", "fr")]
    texts += [None, "", " ", "<|endoftext|><s>", "日本語のテキスト", "🙂🙃 ab", "a\x00b▁c", "-" * 3000, " " * 999, prose(1), prose(1)]
    found = alignment.alignment_report(make(texts)).collect()
    assert sorted(tuple(r) for r in found) == aligned(texts)
    assert alignment.alignment_report(make([])).collect() == []


def test_pairs_of_a_repeated_document_count_each_row(make):
    rows = alignment.alignment_report(make(["one two", "one two"]).withColumn("doc_id", F.lit(1))).collect()
    assert [r["count_sum"] for r in rows] == [2 * r["n_links"] for r in rows] and len(rows) == 2
