"""Cores, spans, trend breaks, frequent sets and unbeaten bars against plain recomputation on small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from strata.operators.segments import segment_lines
from strata.plans import bibliography as B
from strata.plans.preferences import drinkers_covering_others, unbeaten_bars
from strata.plans.ratings import films_loved_together


def _plain_cores(papers):
    near = {}
    for names in papers.values():
        for a in names:
            near.setdefault(a, set()).update(names - {a})
    cores, k = {}, 0
    left = dict(near)
    while left:
        low = [a for a in left if len(near[a] & left.keys()) <= k]
        if not low:
            k += 1
        for a in low:
            cores[a] = k
            del left[a]
    return cores


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_match_peeling(spark, seed):
    rng = random.Random(seed)
    papers = {f"p{i}": {f"a{int(rng.expovariate(0.08))}" for _ in range(rng.choice([1, 2, 2, 3, 12]))} for i in range(60)}
    rows = [(p, a) for p, names in papers.items() for a in names]
    got = B.author_cores(spark.createDataFrame(rows, "pubkey string, author string")).collect()
    assert {r.author: r.core for r in got} == _plain_cores(papers) and len(got) == len({a for _, a in rows})


def test_every_span_of_years_is_estimated(spark):
    rng = random.Random(3)
    years = {f"p{i}": rng.choice([1990, 1991, 1995, 2003, None]) for i in range(300)}
    names = [(p, f"a{rng.randint(0, 150)}") for p in years for _ in range(rng.randint(0, 3))]
    papers = [(p, y) for p, y in years.items()]
    article = spark.createDataFrame(papers[:100], "pubkey string, year int")
    other = spark.createDataFrame([*papers[100:], ("p0", 1970)], "pubkey string, year int")
    summaries = B.yearly_author_summaries(article, other, spark.createDataFrame(names, "pubkey string, author string"))
    got = {(r.from_year, r.to_year): r.est_authors for r in B.authors_by_span(summaries).collect()}
    dated = [(years[p], a) for p, a in names if years[p]] + [(1970, a) for p, a in names if p == "p0"]
    ends = sorted({y for y, _ in dated})
    expected = {(a, b): len({n for y, n in dated if a <= y <= b}) for a, b in itertools.combinations_with_replacement(ends, 2)}
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in expected.items())


def test_breaks_match_every_cut(spark):
    rng = np.random.default_rng(4)
    series = {"a": [(y, round(float(v), 1)) for y, v in zip(range(1950, 1974), rng.normal(3, 1, 24))],
              "flat": [(y, 2.0) for y in range(1960, 1976)], "ten": [(y, float(y % 3)) for y in range(1960, 1970)],
              "few": [(1960, 1.0), (1961, 2.0)], "one": [(1960, 1.0)]}
    rows = [(s, y, v) for s, points in series.items() for y, v in points]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(str(s), int(y), float(v)) for s, y, v in rows], "s string, year int, v double")
    got = {}
    for r in segment_lines(frame, "s", "year", "v", parts=3, least=5).orderBy("first").collect():
        got.setdefault(r.s, []).append((r["first"], r["last"], r.slope))
    for name, points in series.items():
        x, y = np.array(points).T
        n, best = len(x), None
        runs = min(3, max(1, n // 5))
        for cuts in itertools.combinations(range(1, n), runs - 1):
            borders = [0, *cuts, n]
            parts = list(zip(borders, borders[1:]))
            if runs > 1 and min(b - a for a, b in parts) < 5:
                continue
            fits = [np.polyfit(x[a:b] - x[a], y[a:b], 1) if b - a > 1 else [None, y[a]] for a, b in parts]
            error = sum(((np.polyval(f, x[a:b] - x[a]) - y[a:b]) ** 2).sum() for f, (a, b) in zip(fits, parts) if b - a > 1)
            if best is None or round(error, 9) < best[0]:
                best = round(error, 9), [(x[a], x[b - 1], f[0]) for f, (a, b) in zip(fits, parts)]
        assert [g[:2] for g in got[name]] == [b[:2] for b in best[1]]
        assert all(g[2] is b[2] is None or abs(g[2] - b[2]) < 1e-6 for g, b in zip(got[name], best[1]))


def test_sets_that_many_users_love(spark):
    rng = random.Random(5)
    rows = [(u, m, rng.choice([3.5, 4.0, 5.0, None])) for u in range(80) for m in range(1, 9) if rng.random() < 0.6]
    loved = {}
    for u, m, r in rows:
        if r and r >= 4:
            loved.setdefault(u, set()).add(m)
    frame = spark.createDataFrame(rows + rows[:40], "user_id bigint, movie_id bigint, rating double")
    got = {tuple(r.movies): r.users for r in films_loved_together(frame, min_share=0.1, min_users=6).collect()}
    counts = {s: sum(set(s) <= own for own in loved.values()) for n in range(2, 9) for s in itertools.combinations(range(1, 9), n)}
    assert got == {s: n for s, n in counts.items() if n >= max(6, 0.1 * len(loved))} and got
    assert films_loved_together(frame, min_users=1000).count() == 0
    assert films_loved_together(frame.limit(0)).count() == 0


def test_unbeaten_bars_match_all_pairs(spark):
    rng = random.Random(6)
    rows = [(f"b{rng.randint(0, 40)}", f"x{rng.randint(0, 9)}", rng.choice([2.0, 2.25, 3.5, 4.0, None])) for _ in range(200)]
    prices = {}
    for bar, beer, price in rows:
        if price is not None:
            own = prices.setdefault(bar, {})
            own[beer] = min(price, own.get(beer, price))
    values = {bar: (len(own), round(sum(own.values()) / len(own), 9)) for bar, own in prices.items()}
    expected = {(bar, n) for bar, (n, mean) in values.items()
                if not any(m >= n and p <= mean and (m, p) != (n, mean) for m, p in values.values())}
    frame = spark.createDataFrame([*rows, ("dry", "x1", None)], "bar string, beer string, price double")
    assert {(r.bar, r.beers) for r in unbeaten_bars(frame).collect()} == expected


def test_companions_of_drinkers(spark):
    rows = [("a", "x", 1), ("a", "x", None), ("b", "x", 0), ("b", "y", 1), ("c", "x", 1), ("d", "y ", 1)]
    got = drinkers_covering_others(spark.createDataFrame(rows, "drinker string, bar string, times_a_week int"))
    assert {tuple(r) for r in got.collect()} == {("a", "b"), ("a", "c"), ("c", "a"), ("c", "b")}
