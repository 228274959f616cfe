"""Audience questions over the rating tables.

Inputs: ``viewers(user_id, age, zipcode)``, ``films(movie_id, movie_title,
release_date, is_<genre>...)`` and ``film_ratings(user_id, movie_id,
rating)``. Ratings repeat and are skewed (one movie may hold a large share of
all rows), so the plans filter and shrink each side before joining, join
through semi-joins where only existence matters, and aggregate partially.
A rating whose user or movie is missing never qualifies.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint


def genre_flag(genre: str) -> str:
    """Flag column of a genre: ``is_`` plus the lower-cased genre name."""
    return f"is_{genre.lower()}"


def _qualifying_ratings(viewers: DataFrame, films: DataFrame, ratings: DataFrame,
                        zipcode: str, genre: str, min_rating: float) -> DataFrame:
    users = viewers.where(F.col("zipcode") == zipcode).select("user_id")
    movies = films.where(F.col(genre_flag(genre)) == F.lit(True)).select("movie_id")
    return (ratings.where(F.col("rating") >= min_rating)
            .join(users, "user_id", "left_semi")
            .join(movies, "movie_id", "left_semi"))


def loved_movie_count(viewers: DataFrame, films: DataFrame, ratings: DataFrame,
                      zipcode: str = "27708", genre: str = "Action", min_rating: float = 4,
                      distinct: bool = True) -> DataFrame:
    """(number): movies of ``genre`` rated at least ``min_rating`` by users in ``zipcode``.

    ``distinct=False`` counts qualifying rating rows instead of movies.
    """
    q = _qualifying_ratings(viewers, films, ratings, zipcode, genre, min_rating)
    agg = F.count_distinct("movie_id") if distinct else F.count(F.lit(1))
    return q.agg(agg.cast("bigint").alias("number"))


def senior_ratings(viewers: DataFrame, films: DataFrame, ratings: DataFrame,
                   older_than: int = 68, min_rating: float = 3, year: str = "1997") -> DataFrame:
    """(user_id, movie_title) of ratings by older users of movies released in ``year``.

    Repeated rating rows stay repeated. Sorted by user_id, then title.
    """
    users = viewers.where(F.col("age") > older_than).select("user_id")
    movies = (films.where(F.col("release_date").endswith(F.lit(year)))
              .select("movie_id", "movie_title"))
    return (ratings.where(F.col("rating") >= min_rating)
            .join(users, "user_id", "left_semi")
            .join(movies, "movie_id")
            .select("user_id", "movie_title")
            .orderBy("user_id", "movie_title"))


def young_genre_viewers(viewers: DataFrame, films: DataFrame, ratings: DataFrame,
                        younger_than: int = 15, genre: str = "Horror", at_least: int = 2,
                        distinct: bool = False) -> DataFrame:
    """(user_id) of young users with at least ``at_least`` ratings of ``genre`` movies.

    Counts rating rows (repeats included); ``distinct=True`` counts
    different movies instead. Sorted by user_id.
    """
    users = viewers.where(F.col("age") < younger_than).select("user_id")
    movies = films.where(F.col(genre_flag(genre)) == F.lit(True)).select("movie_id")
    rated = (ratings.select("user_id", "movie_id")
             .join(users, "user_id", "left_semi")
             .join(movies, "movie_id", "left_semi"))
    if distinct:
        rated = rated.distinct()
    return (rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= at_least).select("user_id").orderBy("user_id"))


def build_rating_docs(viewers: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One nested document per rating, with user age and movie fields inlined.

    Ratings of unknown users or movies are dropped; repeated ratings give
    repeated documents. The genre flags become a ``genre`` struct.
    """
    users = viewers.select("user_id", "age")
    movies = films.select("movie_id", "movie_title", "release_date",
                          F.struct(F.col("is_action").alias("Action"),
                                   F.col("is_adventure").alias("Adventure"),
                                   F.col("is_animation").alias("Animation"),
                                   F.col("is_horror").alias("Horror")).alias("genre"))
    return (ratings.join(users, "user_id").join(movies, "movie_id")
            .select("user_id", "age", "movie_title", "release_date", "rating", "genre"))


def films_loved_together(film_ratings: DataFrame, threshold: float = 4.0, min_share: float = 0.05,
                         min_users: int = 100) -> DataFrame:
    """(movies, users): every set of two or more movies that enough users love, with their number.

    A user loves a movie with some rating of at least ``threshold``. Enough are ``min_users``, and
    ``min_share`` of all users who love any movie. Spark's frequent-pattern mining spreads the users over
    groups of movies, and never lists the sets that a single user loves.
    """
    loved = (film_ratings.where(F.col("rating") >= threshold).groupBy("user_id")
             .agg(F.collect_set("movie_id").alias("items")))
    loved = reliable_checkpoint(loved)
    users = loved.count()
    needed = max(min_users, math.ceil(min_share * users - 1e-9), 1)
    if users < needed:
        return film_ratings.sparkSession.createDataFrame([], "movies array<bigint>, users bigint")
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / users).fit(loved).freqItemsets
    return (found.where(F.size("items") > 1)
            .select(F.array_sort("items").alias("movies"), F.col("freq").alias("users")))
