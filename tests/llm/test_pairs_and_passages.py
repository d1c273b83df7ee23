"""Near duplicates and benchmark passages against plain brute-force versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from made_documents import make, prose
from tillroll.llm import jaccard, slots
from tillroll.llm.decontamination import find_passages, without_contaminated
from tillroll.llm.jaccard import keep_one_per_group, near_duplicate_groups


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def brute_groups(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_groups_equal_brute_force(make):
    base = prose(1, 120)
    near = [changed(base, [i, i + 40][: 1 + i % 2]) for i in range(25)] + [changed(base, list(range(0, 100, 9)))]
    texts = [None, "", "  \n", "one two", "ONE two", "one two three", base, base, *near, prose(2), prose(3), prose(2) + " end"]
    found = sorted(tuple(r) for r in near_duplicate_groups(make(texts)).collect())
    assert found == brute_groups(texts)


def test_one_of_each_group_stays(make):
    docs = make([prose(1), prose(1), None, None, prose(4)])
    kept = keep_one_per_group(docs.unionByName(docs.filter("doc_id = 4")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]


def test_repeated_rows_do_not_add_to_the_overlap(make):
    base = prose(5, 120)
    texts = [base, changed(base, [10, 30, 50, 70, 90]), prose(6)]
    first, second = ({tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts[:2])
    assert 0.5 < len(first & second) / len(first | second) < 0.7
    docs = make(texts)
    twice = docs.unionByName(docs.filter("doc_id < 2"))
    assert {tuple(r) for r in near_duplicate_groups(twice).select("doc_id", "component_id").collect()} == {(0, 0), (1, 1), (2, 2)}
    assert sorted(r["doc_id"] for r in keep_one_per_group(twice).collect()) == [0, 1, 2]


def test_texts_stay_whatever_their_id_is(make):
    base = prose(7, 120)
    texts = [base, changed(base, [60]), prose(8), prose(8), prose(9), prose(10), prose(11), prose(11), None, None]
    ids = F.element_at(F.array(*[F.lit(x).cast("long") for x in (None, None, None, 3, 5, 5, None, None, None, 5)]),
                       (F.col("doc_id") + 1).cast("int"))
    kept = [(r["doc_id"], r["text"]) for r in keep_one_per_group(make(texts).withColumn("doc_id", ids)).collect()]
    assert len(kept) == 7 and len({(None, base), (None, texts[1])} & set(kept)) == 1
    assert {(3, prose(8)), (5, prose(9)), (5, prose(10)), (None, prose(11)), (None, None), (5, None)} < set(kept)


def test_no_documents(make, spark):
    empty = make([prose(1)]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    assert find_passages(empty, benchmark).collect() == []


def test_passages_equal_brute_force(make, spark):
    item = prose(50, 30)
    benchmark = spark.createDataFrame([(7, item), (8, "short One"), (9, None), (9, "..."), (None, prose(1))],
                                      "item_id long, text string")
    words = item.split()
    texts = [prose(1), prose(2) + " " + " ".join(words[5:20]).upper() + " " + prose(3), " ".join(words[:9]), None, "",
             "a SHORT-one b", "the " * 5000 + item]
    found = {r["doc_id"]: r for r in find_passages(make(texts), benchmark).collect()}
    assert [found[i]["items"] for i in range(7)] == [[None], [7], [], [], [], [8], [7]]
    assert [tuple(s) for s in found[1]["spans"]] == [(60, 75)]
    assert [tuple(s) for s in found[6]["spans"]] == [(5000, 5030)]
    assert found[3]["n_words"] == 0
    clean = without_contaminated(make(texts), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4]


def test_filter_never_stops_a_key_it_holds(spark):
    keys = np.random.default_rng(2).integers(0, 1 << 64, size=5000, dtype=np.uint64)
    table = slots.slot_table(spark.createDataFrame([(k,) for k in keys.view(np.int64).tolist()], "key long"))
    assert slots.may_hold(table, keys).all()
    others = np.random.default_rng(3).integers(0, 1 << 64, size=5000, dtype=np.uint64)
    assert slots.may_hold(table, others).mean() < 0.1
    assert not slots.may_hold(slots.slot_table(spark.createDataFrame([], "key long")), keys).any()


def test_only_pairs_close_enough_are_compared_in_full(spark, make, monkeypatch):
    """Texts of all lengths that share a passage are told apart without shuffling their sets; copies never are."""
    compared = []
    whole = jaccard._not_ruled_out

    def watched(*args):
        compared.append(whole(*args))
        return compared[-1]
    monkeypatch.setattr(jaccard, "_not_ruled_out", watched)
    texts = []
    for i, words in enumerate([40, 90, 300, 3000]):
        common = prose(900 + i, words // 2)
        texts += [f"{common} {prose(1000 + 10 * i + k, words // 2)}" for k in range(4)]
        texts.append(changed(texts[-1], [words // 4]))
    assert sorted(tuple(r) for r in near_duplicate_groups(make(texts)).collect()) == brute_groups(texts)
    assert sum(pairs.count() for pairs in compared) <= 8
