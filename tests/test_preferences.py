"""Preference jobs against DuckDB SQL, hand-made edge cases and a brute-force triangle check."""

from __future__ import annotations

import itertools
import random

import pytest

from strata.jobs import preferences as J
from strata.operators.triangles import triangles
from strata.plans import preferences as P
from strata.plans import preferences_sql as Q
from tests.conftest import assert_rows_equal, duck_rows

CASES = {
    "bars_frequented": (J.bars_frequented, Q.BARS_FREQUENTED_SQL),
    "bar_regulars": (J.bar_regulars, Q.BAR_REGULARS_SQL),
    "affordable_bars": (J.affordable_bars, Q.AFFORDABLE_BARS_SQL),
    "likes_one_not_other": (J.likes_one_not_other, Q.LIKES_ONE_NOT_OTHER_SQL),
    "priciest_bars": (J.priciest_bars, Q.PRICIEST_BARS_SQL),
    "cheapest_offers": (J.cheapest_offers, Q.CHEAPEST_OFFERS_SQL),
    "lowest_price_tiers": (J.lowest_price_tiers, Q.LOWEST_PRICE_TIERS_SQL),
    "mismatched_visits": (J.mismatched_visits, Q.MISMATCHED_VISITS_SQL),
    "only_suitable_bars": (J.only_suitable_bars, Q.ONLY_SUITABLE_BARS_SQL),
    "every_suitable_bar": (J.every_suitable_bar, Q.EVERY_SUITABLE_BAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_rows_equal(job(spark, d).collect(), duck_rows(d, sql))


def test_price_extremes_keep_ties(spark):
    serves = spark.createDataFrame(
        [("b1", "x", 2.0), ("b2", "x", 2.0), ("b3", "x", 3.0), ("b4", "x", 4.0), ("b5", "x", 4.0),
         ("b6", "x", None)], "bar string, beer string, price double")
    likes = spark.createDataFrame([("Eve", "x"), ("Eve", "x")], "drinker string, beer string")
    assert sorted(r.bar for r in P.priciest_bars(likes, serves, "Eve").collect()) == ["b4", "b5"]
    assert sorted(r.bar for r in P.cheapest_offers(serves).collect()) == ["b1", "b2"]
    assert sorted(r.bar for r in P.lowest_price_tiers(serves, 2).collect()) == ["b1", "b2", "b3"]


def test_drinker_without_likes_or_visits_qualifies(spark):
    drinkers = spark.createDataFrame([("Ann", None), ("Bob", "1 Main")], "name string, address string")
    frequents = spark.createDataFrame([("Bob", "Pub", 2), ("Zed", "Pub", 1)],
                                      "drinker string, bar string, times_a_week int")
    likes = spark.createDataFrame([("Bob", "Ale")], "drinker string, beer string")
    serves = spark.createDataFrame([("Pub", "Ale", None), ("Inn", "Ale", 3.0)],
                                   "bar string, beer string, price double")
    only = {r.drinker for r in P.only_suitable_bars(drinkers, frequents, likes, serves).collect()}
    every = {r.drinker for r in P.every_suitable_bar(drinkers, frequents, likes, serves).collect()}
    assert only == {"Ann", "Bob"}
    assert every == {"Ann"}  # Bob likes Ale, served at Inn, which he never visits


def test_triangles_match_brute_force(spark):
    rng = random.Random(7)
    xs, ys, zs = range(6), range(5), range(4)
    # A hot x and a hot z so that both expansion directions are used.
    r = [(rng.choice(xs), rng.choice(ys)) for _ in range(25)] + [(0, y) for y in ys]
    s = [(rng.choice(xs), rng.choice(zs)) for _ in range(20)] + [(0, z) for z in zs]
    t = [(rng.choice(ys), rng.choice(zs)) for _ in range(15)] + [(y, 1) for y in ys]
    expected = {(x, y, z) for (x, y), z in itertools.product(set(r), zs)
                if (x, z) in set(s) and (y, z) in set(t)}
    R = spark.createDataFrame(r, "x int, y int")
    S = spark.createDataFrame(s, "x int, z int")
    T = spark.createDataFrame(t, "y int, z int")
    got = [tuple(row) for row in triangles(R, S, T, "x", "y", "z").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
