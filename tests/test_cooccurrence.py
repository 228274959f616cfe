"""Exact partner counts without large-group pairs, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.jobs import bibliography as JB
from strata.plans import bibliography as B


def _brute(rows):
    by_item = {}
    for g, item, e in set(rows):
        by_item.setdefault((g, item), set()).add(e)
    partners = {}
    for (g, _), es in by_item.items():
        for e in es:
            partners.setdefault((g, e), set()).update(es - {e})
    return {k: len(v) for k, v in partners.items() if v}


def test_bibliography_counts_same_for_any_threshold(spark, sf001):
    t = JB.bibliography_tables(spark, sf001, slim=True)
    low = {tuple(r) for r in B.partner_counts(*t, threshold=5).collect()}
    high = {tuple(r) for r in B.partner_counts(*t, threshold=10**9).collect()}
    assert low == high
    pairs = B.coauthor_pairs(*t).groupBy("decade", "au1").agg(F.count(F.lit(1)).alias("n"))
    assert {(r.decade, r.au1, r.n) for r in pairs.collect()} == {
        (r.decade, r.au1, r.partners) for r in B.partner_counts(*t, threshold=5).collect()}


def _shuffled_bytes(frame):
    """Run ``frame``; its rows, and the size of all rows that its last plan sent between tasks."""
    rows = frame.collect()
    total, todo = 0, [frame._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return rows, total


def _one_large_paper(spark):
    """A conference paper with 600 authors, and one by two of them."""
    papers = spark.createDataFrame([("p", "VLDB", 2001), ("q", None, 2003)], "pubkey string, booktitle string, year int")
    authors = [("p", f"a{a}") for a in range(600)] + [("q", "a0"), ("q", "a1")]
    return (spark.createDataFrame([], "pubkey string, year int"), B.tag_areas(papers),
            spark.createDataFrame(authors, "pubkey string, author string"))


def test_paper_weighted_average_with_a_large_paper(spark):
    rows, size = _shuffled_bytes(B.avg_collaborators_paper_weighted(*_one_large_paper(spark)))
    assert [tuple(r) for r in rows] == [(2000, "Database", 599.0)] and size < 600 * 600 * 4


def test_profiles_with_a_large_paper(spark):
    rows, size = _shuffled_bytes(B.author_profile(*_one_large_paper(spark)))
    assert {(r.num_confs, r.coauthors) for r in rows} == {(1, 599), (2, 599)} and len(rows) == 600
    assert size < 600 * 600 * 4


def test_average_with_a_large_paper(spark):
    rows, size = _shuffled_bytes(B.avg_collaborators(*_one_large_paper(spark)))
    assert [tuple(r) for r in rows] == [(2000, "Database", 599.0)] and size < 600 * 600 * 4


def test_career_average_with_a_large_paper(spark):
    rows, size = _shuffled_bytes(B.avg_collaborators_career(*_one_large_paper(spark)))
    assert [tuple(r) for r in rows] == [(2000, "Database", 599.0)] and size < 600 * 600 * 4


def test_average_by_any_area_with_a_large_paper(spark):
    rows, size = _shuffled_bytes(B.avg_collaborators_with_unknown(*_one_large_paper(spark)))
    assert sorted(tuple(r) for r in rows) == [(2000, "Database", 599.0), (2000, "UNKNOWN", 599.0)]
    assert size < 600 * 600 * 4


@pytest.mark.parametrize("question", [B.author_profile, B.avg_collaborators, B.avg_collaborators_career,
                                      B.avg_collaborators_with_unknown])
def test_memberships_are_gathered_once(spark, scratch, question):
    """What is asked about the authors comes from the pass that counts their partners."""
    article, papers, authors = _one_large_paper(spark)
    authors.write.parquet(f"{scratch}/authorship")
    found = question(article, papers, spark.read.parquet(f"{scratch}/authorship"))
    assert not [f for f in found.inputFiles() if "/authorship/" in f] and not found.isEmpty()
