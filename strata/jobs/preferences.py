"""Preference jobs: ``job(spark, data_dir)`` over drinker, frequents, likes and serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import preferences as P
from strata.sources.tables import read_table, read_tables


def _all(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir, "drinker", "frequents", "likes", "serves")


def bars_frequented(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bars_frequented(read_table(spark, data_dir, "frequents"))


def bar_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    d, f = read_tables(spark, data_dir, "drinker", "frequents")
    return P.bar_regulars(d, f)


def affordable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.affordable_bars(*read_tables(spark, data_dir, "likes", "serves"))


def likes_one_not_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.likes_one_not_other(read_table(spark, data_dir, "likes"))


def priciest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.priciest_bars(*read_tables(spark, data_dir, "likes", "serves"))


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cheapest_offers(read_table(spark, data_dir, "serves"))


def lowest_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lowest_price_tiers(read_table(spark, data_dir, "serves"))


def mismatched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mismatched_visits(*_all(spark, data_dir))


def only_suitable_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.only_suitable_bars(*_all(spark, data_dir))


def every_suitable_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.every_suitable_bar(*_all(spark, data_dir))


def unbeaten_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unbeaten_bars(read_table(spark, data_dir, "serves"))


def drinkers_covering_others(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drinkers_covering_others(read_table(spark, data_dir, "frequents"))
