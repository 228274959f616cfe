"""Document-collection jobs: ``job(spark, data_dir)`` over the stored rating_docs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import documents as D
from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_docs")


def doc_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.doc_match_count(_docs(spark, data_dir))


def doc_young_genre_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.doc_young_genre_viewers(_docs(spark, data_dir))


def doc_label_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document and write the updated collection to a fresh folder."""
    labelled = D.doc_label_ratings(_docs(spark, data_dir))
    path = f"{new_run_dir(spark, 'labelled-docs')}/rating_docs"
    write_table(labelled, path)
    return spark.read.parquet(path)


def doc_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.doc_label_counts(D.doc_label_ratings(_docs(spark, data_dir)))


def doc_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.doc_top_rated(_docs(spark, data_dir))


def doc_labels_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.doc_labels_by_year(D.doc_label_ratings(_docs(spark, data_dir)))
