"""Language, personal data, quality, licences and token counts of texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from made_documents import make, prose
from tillroll.llm import language_id, licences, personal_data, quality, token_counts


def test_languages_of_unseen_texts(make):
    learnt = language_id.train(make([prose(i, 80, la) for i in range(60) for la in ("en", "fr")], ["en", "fr"] * 60))
    texts = [prose(901), prose(902, 60, "fr"), None, "123 !!", "", prose(903) + " " + prose(904, 60, "fr"), "ЖЩЪ ЫЭЮ " * 40]
    found = {r["doc_id"]: r for r in language_id.identify(make(texts), learnt).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "fr", "und", "und", "und"]
    assert [found[i]["rejected"] for i in range(7)] == [False, False, True, True, True, False, True]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_letters_beyond_the_basic_plane_are_letters(make):
    learnt = language_id.train(make([prose(i, 80, la) for i in range(60) for la in ("en", "fr")], ["en", "fr"] * 60))
    texts = ["\U00010428\U00010429 \U0001042A", "\U00020001\U00020002", "\U0001F642 \U0001F643 1"]
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(make(texts), learnt).collect()}
    assert found[0] in ("en", "fr") and found[1] in ("en", "fr") and found[2] == "und"


def test_rare_language_with_many_characters_is_known(make):
    # The texts are made up: random characters, a few of them frequent.
    def signs(seed: int, first: int = 0x4E00) -> str:
        draw = random.Random(seed)
        return "".join(chr(first + int(1500 * draw.random() ** 3)) for _ in range(1500))

    common = [prose(i, 120, la) for i in range(600) for la in ("en", "fr")]
    for documents in (8, 20):
        rare = [signs(i) for i in range(documents)]
        learnt = language_id.train(make([*common, *rare], [*["en", "fr"] * 600, *["zh"] * documents]))
        texts = [*[signs(900 + i) for i in range(10)], prose(901), signs(1, 0xAC00), "ЖЩЪ ЫЭЮ " * 40]
        found = {r["doc_id"]: r for r in language_id.identify(make(texts), learnt).collect()}
        assert [found[i]["lang_pred"] for i in range(11)] == ["zh"] * 10 + ["en"]
        assert [found[i]["rejected"] for i in range(13)] == [False] * 11 + [True] * 2


def test_without_labelled_texts_every_language_is_unknown(make):
    docs = make([prose(1), None], [None, "en"])
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.train(docs)).collect()} == {"und"}


def test_personal_data_is_found_and_redacted(make):
    # The addresses and numbers are made up for this test.
    texts = ["ask ann.b@mail.example.com or +1 (212) 555-0100 now", "host 10.0.0.300 and 10.0.0.255", None, "",
             "card 4111 1111 1111 1111 ok, 4111 1111 1111 1112 not", "é@x.y a@b@c.d"]
    found = {r["doc_id"]: r["base_spans"] for r in personal_data.find_personal_data(make(texts)).collect()}
    named = [[(personal_data.KINDS[s["order"]], (texts[i] or "")[s["start"]:s["end"]]) for s in found[i]] for i in range(6)]
    assert named == [[("email", "ann.b@mail.example.com"), ("phone", "+1 (212) 555-0100")], [("ip", "10.0.0.255")], [], [],
                     [("card", "4111 1111 1111 1111")], [("email", "b@c.d")]]
    clean = {r["doc_id"]: r for r in personal_data.redact(make(texts)).collect()}
    assert clean[0]["text"] == "ask [EMAIL] or [PHONE] now" and clean[0]["n_chars"] == 26
    assert clean[2]["text"] is None


def test_long_texts_give_the_personal_data_of_a_plain_search(make):
    # The addresses and numbers are made up for this test.
    draw = random.Random(4)
    kinds = ["a{0}@mail.example.com", "10.{0}.0.{0}", "+1 212 555 {0:04d}", "4111 1111 1111 1111", "x{0}", "é", "({0})", "[at]", "."]
    texts = ["".join(draw.choice(kinds).format(draw.randint(0, 400)) + draw.choice([" ", ", ", "\n", "-", "", " word "])
                     for _ in range(n)) for n in (0, 5, 400, 3000)] + [" ".join(f"ann{i}@b.example" for i in range(20_000))]

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = {r["doc_id"]: [tuple(s) for s in r["base_spans"]] for r in personal_data.find_personal_data(make(texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sorted((m.start(), personal_data.KINDS.index(kind), m.end()) for kind, (pattern, fits) in plain.items()
                                  for m in re.finditer(pattern, text) if fits(m.group()))
    assert len(found[4]) == 20_000


def test_redaction_keeps_other_columns_and_rows(make):
    # The address is made up for this test.
    docs = make(["to a.b@c.example", "to a.b@c.example", None]).withColumn("all_spans", F.lit(3)).withColumn("pieces", F.lit("p"))
    rows = personal_data.redact(docs.union(docs)).collect()
    assert sorted(str(r["text"]) for r in rows) == ["None"] * 2 + ["to [EMAIL]"] * 4
    assert {(r["all_spans"], r["pieces"]) for r in rows} == {(3, "p")} and rows[0].__fields__ == docs.columns
    assert personal_data.redact(docs.limit(0)).collect() == []


def test_quality_tells_noise_from_prose(make, spark):
    texts = [prose(i) if i % 2 else f"{prose(i, 3)}!!! ".upper() * 20 for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    docs = make([*texts, None])
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)]) >= 0.95
    assert 0 <= scores[300] <= 1


def test_licences_whole_and_quoted(make):
    mit = licences.KNOWN[0][1]
    texts = ["Copyright (c) 2020 A. Nyone\n" + mit.replace("license", "licence").upper(), "x\nReleased under the MIT License\ny",
             "no licence at all", None, "Licensed under the Apache License, Version 2.0."]
    found = {r["doc_id"]: (r["licence_of_whole"], r["licences"]) for r in licences.find_licences(make(texts)).collect()}
    assert [found[i] for i in range(5)] == [("MIT", ["MIT"]), (None, ["MIT"]), (None, []), (None, []), ("Apache-2.0", ["Apache-2.0"])]


def test_full_licences_are_found_alone_and_inside_other_texts(make):
    full = {licence: text for licence, text in reversed(licences.KNOWN)}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"]
    texts = dict(licences._full_texts()[::-1])
    whole = [texts.get(name, full[name]) for name in names]
    mit = licences.KNOWN[0][1].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    header = "# " + licences._APACHE_HEADER.replace("\n", "\n# ").replace("LICENSE-2.0\n# ", "LICENSE-2.0\n#\n# ")
    docs = make([*whole, f"A tool.\n\n{mit}\n\nThe end.", f"{header}\nimport this", f"Read me.\n\n{texts['Apache-2.0']}\nBye."])
    found = {r["doc_id"]: (r["licence_of_whole"], r["licences"]) for r in licences.find_licences(docs).collect()}
    assert [found[i] for i in range(7)] == [(name, [name]) for name in names]
    assert [found[i] for i in range(7, 10)] == [(None, ["MIT"]), (None, ["Apache-2.0"]), (None, ["Apache-2.0"])]


def test_edits_give_the_counts_of_encoding_anew(make):
    ranks, draw = token_counts.read_ranks(), random.Random(5)
    count = token_counts.counter(ranks)
    texts = [prose(i, 700) + "\n\n  it's 'll " * 3 for i in range(6)] + [None, "", "x" * 3000]
    edits = [[(draw.randint(0, 5000), draw.randint(0, 900), draw.choice(["", " ", "'s", "\n new words 12"])) for _ in range(8)]
             for _ in texts]
    rows = [F.array(*[F.struct(*[F.lit(x) for x in e]) for e in own]) for own in edits]
    docs = make(texts).withColumn("edits", F.array(*rows)[F.col("doc_id").cast("int")])
    found = {r["doc_id"]: r for r in token_counts.recount(docs, ranks).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert found[i]["n_tokens_before"] == count(text)
        for at, removed, inserted in edits[i]:
            text = text[:at] + inserted + text[at + removed:]
        assert (found[i]["n_tokens"], found[i]["n_chars"]) == (count(text), len(text))


def test_quality_of_odd_tables(make, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    texts = [prose(i) if i % 2 else f"{prose(i, 1)} " * 30 for i in range(60)]
    docs = make(texts)
    assert quality.score(make([]), quality.train(make([]), labels)).collect() == []
    assert {r["score"] for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}
    learnt = quality.train(docs.union(docs.limit(7)), labels)
    odd = make(["", " \n", prose(1, 200_000), prose(3), prose(3)])
    scores = [r["score"] for r in quality.score(odd, learnt).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] == scores[4]


def test_trees_learn_from_every_document(spark):
    """A few telling documents among very many others are enough; the numbers are made up for the test."""
    telling = [f"card 4111 1111 1111 {n} here" for n in range(1000, 1060)] + [f"host 10.0.{n}.{k} up" for n in range(4) for k in (7, 900)]
    plain = spark.range(2_000_000).select(F.concat(F.lit("nothing "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    assert personal_data.train(plain.unionByName(spark.createDataFrame([(t,) for t in telling], "text string"))) is not None


def test_counting_grams_takes_little_memory():
    text = " ".join(prose(i, 1000) for i in range(900))
    batch = pa.record_batch([pa.array(["en"] * 8), pa.array([text[i::8] for i in range(8)])], ["lang", "text"])
    tracemalloc.start()
    try:
        counted = sum(sum(rows.column(2).to_pylist()) for rows in language_id._count_grams(["en"])(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted > 0.9 * len(text)
    assert peak < 100 << 20
