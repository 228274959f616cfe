"""Link-graph jobs: DuckDB SQL, hand-made graphs and a NumPy PageRank."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from strata.jobs import graph as J
from strata.plans import graph as G
from strata.plans import graph_sql as Q
from strata.sources.adjacency import adjacency_edges, rejected_lines
from tests.conftest import assert_rows_equal, duck_rows

CASES = {
    "link_edges": (J.link_edges, Q.LINK_EDGES_SQL),
    "link_counts": (J.link_counts, Q.LINK_COUNTS_SQL),
    "no_outlinks": (J.no_outlinks, Q.NO_OUTLINKS_SQL),
    "no_inlinks": (J.no_inlinks, Q.NO_INLINKS_SQL),
    "link_report": (J.link_report, Q.LINK_REPORT_SQL),
    "untitled_targets": (J.untitled_targets, Q.UNTITLED_TARGETS_SQL),
    "pagerank": (J.pagerank, Q.PAGERANK_SQL),
    "top_pages": (J.top_pages, Q.TOP_PAGES_SQL),
    "pagerank_report": (J.pagerank_report, Q.PAGERANK_REPORT_SQL),
}
ORDERED = {"no_outlinks", "no_inlinks", "top_pages", "pagerank_report"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_rows_equal(job(spark, d).collect(), duck_rows(d, sql), ordered=name in ORDERED, rel=1e-8)


def test_line_forms(spark):
    lines = spark.createDataFrame(
        [("1:2 3",), ("2: 3 3",), ("5:",), ("12:  34  56 ",), ("7 : 7",), ("no colon",),
         ("8: 9 x",), ("x: 1",), ("2: 4",)], "line string")
    got = sorted(tuple(r) for r in adjacency_edges(lines).collect())
    assert got == sorted([(1, 2), (1, 3), (2, 3), (2, 3), (12, 34), (12, 56), (7, 7), (2, 4)])
    bad = sorted(r.line for r in rejected_lines(lines).collect())
    assert bad == ["8: 9 x", "no colon", "x: 1"]


def test_pagerank_one_step_by_hand(spark):
    titles = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, title string")
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src bigint, dst bigint")
    got = {r.id: r.rank for r in G.pagerank(spark, titles, edges, iterations=1).collect()}
    assert got == pytest.approx({1: 6.976744186, 2: 26.744186047, 3: 66.279069767}, rel=1e-8)


def test_untitled_targets_by_hand(spark):
    titles = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, title string")
    edges = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 1), (7, 8)], "src bigint, dst bigint")
    assert {tuple(r) for r in G.untitled_targets(titles, edges).collect()} == {(7, 3, 2), (8, 1, 1)}


def test_pagerank_untitled_target(spark):
    titles = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, title string")
    edges = spark.createDataFrame([(1, 2), (1, 9)], "src bigint, dst bigint")
    ranks = G.pagerank(spark, titles, edges, iterations=1)
    got = {r.id: r.rank for r in ranks.collect()}
    assert got == pytest.approx({1: 11.538461538, 2: 44.230769231, 9: 44.230769231}, rel=1e-8)
    assert [r.id for r in G.top_pages(titles, ranks).collect()] == [2, 1]


def _numpy_pagerank(titles, edges, iterations=10, d=0.85):
    ids = sorted(set(titles) | {s for s, _ in edges} | {t for _, t in edges})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(titles)
    rank = np.zeros(len(ids))
    ranked = np.zeros(len(ids), dtype=bool)
    for t in titles:
        rank[pos[t]] = 100.0 / n
        ranked[pos[t]] = True
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    for _ in range(iterations):
        received = np.zeros(len(ids))
        reached = ranked.copy()
        for s, targets in out.items():
            if ranked[pos[s]]:
                for t in targets:
                    received[pos[t]] += rank[pos[s]] / len(targets)
                    reached[pos[t]] = True
        rank = np.where(reached, (1 - d) * 100.0 / n + d * received, 0.0)
        ranked = reached
    rank = rank * 100.0 / rank[ranked].sum()
    return {v: rank[pos[v]] for v in ids if ranked[pos[v]]}


def test_pagerank_matches_numpy_on_skewed_graph(spark):
    rng = np.random.default_rng(3)
    titles = list(range(1, 41))
    # A hub receives a large share of links; a source spans two lines; 99 is untitled.
    edges = [(int(rng.integers(1, 41)), int(rng.integers(1, 41))) for _ in range(120)]
    edges += [(s, 1) for s in range(2, 30)] + [(5, 99), (99, 7), (3, 3), (3, 3)]
    expected = _numpy_pagerank(titles, edges)
    T = spark.createDataFrame([(t, f"t{t}") for t in titles], "id bigint, title string")
    E = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.rank for r in G.pagerank(spark, T, E, checkpoint_every=2).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert sum(got.values()) == pytest.approx(100.0)


def test_reports_written_as_text(spark, sf001):
    from strata.session import checkpoint_root
    J.pagerank_report(spark, sf001).collect()
    files = sorted(glob.glob(f"{checkpoint_root(spark)}/strata-runs/pagerank-report-*/top_pages.txt/part-*"))
    assert files
    lines = open(files[-1]).read().splitlines()
    assert len(lines) == 10 and all(x.startswith("(") and x.endswith(")") for x in lines)
