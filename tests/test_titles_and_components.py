"""Title search, duplicate papers, set joins and strong components against plain recomputation."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from strata.operators import strong_components as strong_components_module
from strata.operators.set_joins import containing_sets, similar_sets
from strata.operators.strong_components import strong_components
from strata.plans import titles
from strata.plans.graph import link_components

PAPERS = "table_name string, pubkey string, title string"


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.fixture(scope="module")
def papers():
    rng = random.Random(1)
    vocabulary = ["graph", "stream", "learning", "kernel", "möbius", "of", "the", "on", "Überlauf", "x2", "mobius"]
    rows = [(rng.choice(["article", "inproceedings"]), f"k{i}", " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))))
            for i in range(250)]
    rows += [("article", "none", None), ("article", "blank", "-- !"), ("article", "two", "Graph: graph, GRAPH!"),
             ("inproceedings", "two", "stream of the Learning"), ("article", "long", "kernel " * 300)]
    return list({r[:2]: r for r in rows}.values())


def test_search_scores_match_a_plain_ranking(spark, scratch, papers):
    titles.write_title_index(spark, spark.createDataFrame(papers, PAPERS), scratch)
    asked = ["graph stream learning", "Möbius kernel kernel", "nothing fits", ""]
    got = {(r.search, r["rank"]): r for r in titles.search_titles(spark, scratch, asked, k=30).collect()}
    texts = {p[:2]: _words(p[2]) for p in papers if _words(p[2])}
    mean = sum(map(len, texts.values())) / len(texts)
    count = 0
    for search in asked:
        scores = {}
        for word in set(_words(search)):
            df = sum(word in t for t in texts.values())
            for key, t in texts.items():
                tf = t.count(word)
                scores[key] = scores.get(key, 0) + math.log(1 + (len(texts) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (
                    tf + 1.2 * (0.25 + 0.75 * len(t) / mean))
        best = sorted((-round(s, 9), key) for key, s in scores.items() if s > 0)[:30]
        for rank, (score, key) in enumerate(best, 1):
            r = got[search, rank]
            assert (r.table_name, r.pubkey) == key and math.isclose(r.score, -score, abs_tol=1e-8)
        count += len(best)
    assert count == len(got) == 60


def test_duplicates_match_all_pairs(spark, papers):
    got = {(r.pubkey1, r.pubkey2): r.similarity for r in titles.duplicate_papers(spark.createDataFrame(papers, PAPERS)).collect()}
    expected = {}
    for (_, a, s), (_, b, t) in itertools.combinations(papers, 2):
        x, y = set(_words(s)), set(_words(t))
        if a != b and x and y and len(x & y) / len(x | y) >= 0.8:
            pair = (min(a, b), max(a, b))
            expected[pair] = max(expected.get(pair, 0), len(x & y) / len(x | y))
    assert got == expected and len(got) > 50


@pytest.mark.parametrize("least", [0.3, 0.6, 0.8, 1.0])
def test_similar_sets_are_all_found(spark, least):
    rng = random.Random(2)
    sets = {frozenset(min(int(rng.expovariate(0.15)), 25) for _ in range(rng.randint(1, 14))) for _ in range(300)}
    sets = list(enumerate(map(sorted, sets)))
    found = similar_sets(spark.createDataFrame(sets, "set_id bigint, items array<int>"), least)
    expected = {(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2)
                if len({*x} & {*y}) / len({*x} | {*y}) >= least}
    rows = [tuple(sorted((r.a, r.b))) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("most_subsets", [1, 20, 1000])
def test_similar_sets_do_not_depend_on_how_they_are_found(spark, most_subsets):
    rng = random.Random(4)
    base = [rng.sample(range(40), rng.randint(4, 24)) for _ in range(40)]
    sets = {frozenset(rng.sample(s, len(s) - rng.randint(0, 3)) + rng.sample(range(40), rng.randint(0, 2))) for s in base * 6}
    sets = list(enumerate(map(sorted, sets)))
    found = similar_sets(spark.createDataFrame(sets, "set_id bigint, items array<int>"), 0.8, most_subsets=most_subsets)
    expected = {(a, b): len({*x} & {*y}) / len({*x} | {*y}) for (a, x), (b, y) in itertools.combinations(sets, 2)}
    rows = [(tuple(sorted((r.a, r.b))), r.similarity) for r in found.collect()]
    assert len(rows) == len(dict(rows)) > 100 and dict(rows) == {p: s for p, s in expected.items() if s >= 0.8}


def test_containing_sets_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(f"d{rng.randint(0, 60)}", f"b{int(rng.expovariate(0.3))}") for _ in range(260)]
    held = {}
    for owner, item in rows:
        held.setdefault(owner, set()).add(item)
    expected = {(a, b) for a, b in itertools.permutations(held, 2) if held[a] <= held[b]}
    got = containing_sets(spark.createDataFrame([*rows, (None, "b1"), ("d1", None)], "o string, i string"), "o", "i").collect()
    assert len(got) == len(expected) > 20 and {tuple(r) for r in got} == expected


def _plain_components(edges):
    reach = {n: {n} for e in edges for n in e}
    for _ in reach:
        for a, b in edges:
            reach[a] |= reach[b]
    return {n: min(m for m in reach[n] if n in reach[m]) for n in reach}


@pytest.mark.parametrize("seed, links", [(1, 25), (2, 45), (3, 90)])
def test_components_match_plain_reachability(spark, seed, links):
    rng = random.Random(seed)
    edges = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(links)]
    got = {r.id: r.component for r in strong_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == _plain_components(edges)


def test_component_sizes(spark):
    edges = [(5, 3), (3, 5), (5, 3), (7, 7), (3, 9)]
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert {tuple(r) for r in link_components(frame).collect()} == {(3, 3, 2), (5, 3, 2), (7, 7, 1), (9, 9, 1)}
    assert link_components(frame.limit(0)).count() == 0


def test_links_stay_in_place_between_rounds(spark, monkeypatch):
    """Without small tables to broadcast, each round joins the kept links where they are."""
    plans, write = [], strong_components_module.reliable_checkpoint

    def watched(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString().splitlines())
        return write(frame)

    monkeypatch.setattr(strong_components_module, "reliable_checkpoint", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src bigint, dst bigint")
        nodes = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id bigint, value bigint")
        found = strong_components_module._spread(links, nodes, "src", "dst")
        assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) >= 2
    for plan in plans:
        scan = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line)
        join = max(i for i, line in enumerate(plan[:scan]) if "Join" in line)
        assert not [line for line in plan[join + 1:scan] if "Exchange" in line or "Sort " in line]
