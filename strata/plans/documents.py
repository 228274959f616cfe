"""Questions and bulk updates over the rating document collection.

A document is one rating with user and movie fields inlined:
``doc_id, user_id, age, movie_title, release_date, rating`` and a nested
``genre`` struct of Boolean flags. A missing field or flag is NULL and
never matches a condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import rating_label
from strata.operators.updates import update_where


def _genre(genre: str):
    return F.col("genre").getField(genre)


def doc_match_count(docs: DataFrame, pattern: str = "1995", genre: str = "Animation") -> DataFrame:
    """(cnt): documents whose release date matches ``pattern`` anywhere and flag is set."""
    return (docs.where(F.col("release_date").rlike(pattern) & (_genre(genre) == F.lit(True)))
            .agg(F.count(F.lit(1)).alias("cnt")))


def doc_young_genre_viewers(docs: DataFrame, younger_than: int = 15, genre: str = "Horror",
                            at_least: int = 2) -> DataFrame:
    """(user_id): young users with at least ``at_least`` documents of the genre, ascending."""
    return (docs.where((F.col("age") < younger_than) & (_genre(genre) == F.lit(True))
                       & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= at_least).select("user_id").orderBy("user_id"))


def doc_label_ratings(docs: DataFrame, low: float = 2, high: float = 4) -> DataFrame:
    """Every document with ``summary`` set from its rating; unrated ones stay unlabelled.

    Idempotent: applying it again sets the same labels.
    """
    labelled = update_where(docs, F.col("rating").isNotNull(),
                            {"summary": rating_label(F.col("rating"), low, high)})
    return labelled.withColumn("summary", F.col("summary").cast("string"))


def doc_label_counts(labelled: DataFrame) -> DataFrame:
    """(summary, count) per label, NULL as its own group; by count then label."""
    return (labelled.groupBy("summary").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").asc(), F.col("summary").asc_nulls_first()))


def doc_top_rated(docs: DataFrame, genre: str = "Adventure", min_count: int = 100,
                  k: int = 20) -> DataFrame:
    """(movie_title, average_rating): top ``k`` titles of the genre with enough documents.

    Movies sharing a title merge. Unrated documents count toward
    ``min_count`` but not toward the mean.
    """
    g = (docs.where(_genre(genre) == F.lit(True))
         .groupBy("movie_title")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("average_rating")))
    return (g.where(F.col("n") >= min_count)
            .orderBy(F.col("average_rating").desc_nulls_last(), F.col("movie_title").asc())
            .limit(k).select("movie_title", "average_rating"))


def release_year_text(release_date) -> "F.Column":
    """Up to four characters of the date from the eighth on: '01-Jan-1995' gives '1995'."""
    return F.substring(release_date, 8, 4)


def doc_labels_by_year(labelled: DataFrame, k: int = 100) -> DataFrame:
    """(year, summary, count) per release-year text and label; first ``k`` rows.

    Ordered by year as text, then label descending with unlabelled last.
    """
    y = labelled.select(release_year_text(F.col("release_date")).alias("year"), "summary")
    return (y.where(F.col("year").isNotNull() & (F.col("year") != ""))
            .groupBy("year", "summary").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("year").asc(), F.col("summary").desc_nulls_last())
            .limit(k))
