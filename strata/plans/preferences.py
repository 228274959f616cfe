"""Set questions over drinkers, bars and beers.

Inputs: ``drinker(name, address)``, ``frequents(drinker, bar,
times_a_week)``, ``likes(drinker, beer)`` and ``serves(bar, beer, price)``.
Every answer is a set: duplicates are removed after projection. Names
compare exactly (case and spaces matter). NULL prices never qualify for a
price comparison and are dropped before any extreme is taken.

"Only" and "every" questions are answered with anti-joins and a triangle
listing (see :mod:`strata.operators.triangles`), never with a product of a
hot beer's likers and its bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.set_joins import containing_sets
from strata.operators.triangles import triangles


def bars_frequented(frequents: DataFrame, drinker: str = "Ilse Varnholt") -> DataFrame:
    """(bar): bars the drinker frequents, however often."""
    return frequents.where(F.col("drinker") == drinker).select("bar").distinct()


def bar_regulars(drinkers: DataFrame, frequents: DataFrame, bar: str = "Quiet Lantern",
                 more_than: int = 1) -> DataFrame:
    """(name, address): listed drinkers visiting ``bar`` more than ``more_than`` times a week."""
    visits = (frequents.where((F.col("bar") == bar) & (F.col("times_a_week") > more_than))
              .select(F.col("drinker").alias("name")))
    return drinkers.join(visits, "name", "left_semi").select("name", "address").distinct()


def affordable_bars(likes: DataFrame, serves: DataFrame, drinker: str = "Ilse Varnholt",
                    below: float = 2.75) -> DataFrame:
    """(bar): bars serving a beer the drinker likes at a price strictly below ``below``."""
    liked = likes.where(F.col("drinker") == drinker).select("beer")
    return (serves.where(F.col("price") < below)
            .join(liked, "beer", "left_semi").select("bar").distinct())


def likes_one_not_other(likes: DataFrame, liked: str = "Hollow Lager",
                        other: str = "Grey Ale") -> DataFrame:
    """(drinker): drinkers who like ``liked`` and do not like ``other`` (set difference)."""
    yes = likes.where(F.col("beer") == liked).select("drinker")
    no = likes.where(F.col("beer") == other).select("drinker")
    return yes.join(no, "drinker", "left_anti").distinct()


def priciest_bars(likes: DataFrame, serves: DataFrame, drinker: str = "Ilse Varnholt") -> DataFrame:
    """(beer, bar): for each beer the drinker likes, the bars at its highest price, ties kept.

    The maximum per beer is a partial aggregate joined back on (beer,
    price); no window holds a popular beer's offers in one task.
    """
    liked = likes.where(F.col("drinker") == drinker).select("beer").distinct()
    offers = serves.where(F.col("price").isNotNull()).join(liked, "beer", "left_semi")
    top = offers.groupBy("beer").agg(F.max("price").alias("price"))
    return offers.join(top, ["beer", "price"], "left_semi").select("beer", "bar").distinct()


def lowest_price_tiers(serves: DataFrame, k: int = 2) -> DataFrame:
    """(bar, beer, price): offers at one of the ``k`` lowest distinct prices.

    The k prices come from a top-k over distinct prices (at most k rows), so
    the final semi-join broadcasts a side of known size.
    """
    prices = (serves.where(F.col("price").isNotNull()).select("price").distinct()
              .orderBy("price").limit(k))
    return serves.join(prices, "price", "left_semi").select("bar", "beer", "price").distinct()


def cheapest_offers(serves: DataFrame) -> DataFrame:
    """(bar, beer, price): all offers at the lowest price anywhere."""
    return lowest_price_tiers(serves, 1)


def _listed_visits(drinkers: DataFrame, frequents: DataFrame) -> DataFrame:
    names = drinkers.select(F.col("name").alias("drinker"))
    return frequents.select("drinker", "bar").join(names, "drinker", "left_semi").distinct()


def mismatched_visits(drinkers: DataFrame, frequents: DataFrame, likes: DataFrame,
                      serves: DataFrame) -> DataFrame:
    """(drinker, bar): visits by listed drinkers to bars serving nothing they like."""
    visits = _listed_visits(drinkers, frequents)
    matched = (triangles(visits, likes, serves, "drinker", "bar", "beer")
               .select("drinker", "bar").distinct())
    return visits.join(matched, ["drinker", "bar"], "left_anti")


def only_suitable_bars(drinkers: DataFrame, frequents: DataFrame, likes: DataFrame,
                       serves: DataFrame) -> DataFrame:
    """(drinker): listed drinkers whose every visited bar serves a beer they like.

    Drinkers who visit no bar qualify.
    """
    bad = mismatched_visits(drinkers, frequents, likes, serves).select("drinker")
    names = drinkers.select(F.col("name").alias("drinker")).distinct()
    return names.join(bad, "drinker", "left_anti")


def every_suitable_bar(drinkers: DataFrame, frequents: DataFrame, likes: DataFrame,
                       serves: DataFrame) -> DataFrame:
    """(drinker): listed drinkers who visit every bar serving a beer they like.

    Relational division, written as counts: for each liked beer, the bars
    serving it that the drinker visits must be all bars serving it. Drinkers
    with no liked beer served anywhere qualify.
    """
    names = drinkers.select(F.col("name").alias("drinker")).distinct()
    liked = likes.select("drinker", "beer").join(names, "drinker", "left_semi").distinct()
    offers = serves.select("bar", "beer").where(F.col("bar").isNotNull()).distinct()
    bars_per_beer = offers.groupBy("beer").agg(F.count(F.lit(1)).alias("bars"))
    visits = frequents.select("drinker", "bar").join(names, "drinker", "left_semi").distinct()
    covered = (triangles(visits, liked, offers, "drinker", "bar", "beer")
               .groupBy("drinker", "beer").agg(F.count(F.lit(1)).alias("visited")))
    failing = (liked.join(bars_per_beer, "beer")
               .join(covered, ["drinker", "beer"], "left")
               .where(F.coalesce(F.col("visited"), F.lit(0)) < F.col("bars"))
               .select("drinker"))
    return names.join(failing, "drinker", "left_anti")


def unbeaten_bars(serves: DataFrame) -> DataFrame:
    """(bar, beers, avg_price): bars that no other bar beats on both price and choice.

    A bar beats another if it is no dearer on average and has no fewer beers, and is better in one of
    the two. Means equal to nine decimals are equal. Only the lowest mean for each number of beers can
    stay, so bars are reduced to one row for each such number before these are compared in order.
    """
    prices = serves.where(F.col("price").isNotNull()).groupBy("bar", "beer").agg(F.min("price").alias("price"))
    bars = (prices.groupBy("bar").agg(F.count(F.lit(1)).alias("beers"), F.avg("price").alias("avg_price"))
            .withColumn("_mean", F.round("avg_price", 9)))
    larger = Window.orderBy(F.desc("beers")).rowsBetween(Window.unboundedPreceding, -1)
    best = (bars.groupBy("beers").agg(F.min("_mean").alias("_mean"))
            .withColumn("_larger", F.min("_mean").over(larger))
            .where(F.col("_larger").isNull() | (F.col("_mean") < F.col("_larger"))).drop("_larger"))
    return bars.join(best, ["beers", "_mean"], "left_semi").select("bar", "beers", "avg_price")


def drinkers_covering_others(frequents: DataFrame) -> DataFrame:
    """(drinker, companion): pairs of drinkers where the companion frequents all of the drinker's bars."""
    return containing_sets(frequents, "drinker", "bar").toDF("drinker", "companion")
