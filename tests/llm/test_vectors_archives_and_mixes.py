"""Nearest vectors, archive audits and source mixes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fixity, mixing, nearest


def test_nearest_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 16)).astype(np.float32)
    vectors[17] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest(table.filter("vec_id % 50 = 0"), table).collect()
    wide = vectors.astype(np.float64)
    length = np.sqrt((wide * wide).sum(axis=1))
    for q in range(0, 300, 50):
        score = (wide * wide[q]).sum(axis=1) / (length * length[q])
        score[q] = -2
        best = np.lexsort((np.arange(300), -score))[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best.tolist()
    assert len(found) == 30


def test_one_block_of_queries_is_searched_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 64)
    values = np.random.default_rng(5).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] * 2, "vec_id long, embedding array<double>")
    tiles = nearest._tiles(table.filter("vec_id < 30"), table.dropDuplicates(["vec_id"]))
    tasks = tiles.groupBy(F.spark_partition_id()).agg(F.sum(F.size("ids")).alias("n")).collect()
    assert len(tasks) >= 4 and max(r["n"] for r in tasks) < 600 == sum(r["n"] for r in tasks)
    assert len(nearest.nearest(table.filter("vec_id < 30"), table).collect()) == 150
    few = table.filter("vec_id < 3")
    assert len(nearest.nearest(few, few).collect()) == 6
    assert nearest.nearest(few, table.limit(0)).collect() == [] == nearest.nearest(table.limit(0), few).collect()


def test_audit_finds_each_damaged_record(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"),
                                     F.repeat(F.lit("page "), (F.col("id") % 50).cast("int")).alias("html"))
    records = fixity.archive_records(pages.unionByName(spark.createDataFrame([(None, None, None), (5000, None, None)], "page_id long, url string, html string")))
    assert fixity.audit(records, records).collect() == []
    # The damage is made up for this test.
    broken = records.filter("page_id <> 11").withColumn(
        "record", F.when(F.col("page_id") == 2500, F.lit(b"broken")).otherwise(F.col("record")))
    found = fixity.audit(records, broken).join(records, ["archive", "offset"])
    assert sorted((r["page_id"], r["damage"]) for r in found.collect()) == [(11, "missing"), (2500, "changed")]
    assert {r["damage"] for r in fixity.audit(broken.limit(0), records).collect()} == {"added"}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 10), ("a", "en", "y", 1000), ("b", "en", "x", 1000), ("b", None, None, 1000)],
                                   "domain string, lang string, source string, tokens long")
    budgets = {(r["domain"], r["lang"], r["source"]): r["budget"]
               for r in mixing.leaf_budgets(leaves, 400, {"lang": {"en": 3.0}}, max_epochs=2).collect()}
    assert budgets == pytest.approx({("a", "en", "x"): 20, ("a", "en", "y"): 180, ("b", "en", "x"): 150, ("b", None, None): 50})


def test_mix_meets_its_budget(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("domain"), F.lit(None).cast("string").alias("lang"),
                                    (F.col("id") % 2).cast("string").alias("source"), F.lit(10).alias("n_tokens"))
    chosen = mixing.mix(docs, budget_share=0.3)
    assert chosen.agg(F.sum(F.col("n_tokens") * F.col("epochs"))).first()[0] == pytest.approx(12_000, abs=20)
    assert mixing.mix(docs.limit(0)).collect() == []
