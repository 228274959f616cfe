"""Explicit schemas of the stored input tables.

Reading with a schema skips inference, fixes the column types the jobs rely
on, and lets Parquet prune every column a job does not name.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR_LIST = T.ArrayType(T.StringType())

PUB_RECORDS = T.StructType([
    T.StructField("rec_pos", T.LongType()),
    T.StructField("rec_key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("mdate", T.StringType()),
    T.StructField("publtype", T.StringType()),
    T.StructField("author", _STR_LIST),
    T.StructField("editor", _STR_LIST),
    T.StructField("title", _STR_LIST),
    T.StructField("journal", _STR_LIST),
    T.StructField("booktitle", _STR_LIST),
    T.StructField("year", _STR_LIST),
])

DUMP_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("zipcode", T.StringType()),
])

GENRE_FLAGS = ["action", "adventure", "animation", "childrens", "comedy", "drama",
               "horror", "romance", "scifi"]

FILMS = T.StructType(
    [T.StructField("movie_id", T.LongType()),
     T.StructField("movie_title", T.StringType()),
     T.StructField("release_date", T.StringType())]
    + [T.StructField(f"is_{g}", T.BooleanType()) for g in GENRE_FLAGS])

FILM_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

GENRE_STRUCT = T.StructType([
    T.StructField("Action", T.BooleanType()),
    T.StructField("Adventure", T.BooleanType()),
    T.StructField("Animation", T.BooleanType()),
    T.StructField("Horror", T.BooleanType()),
])

RATING_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("genre", GENRE_STRUCT),
])

DRINKER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
])

FREQUENTS = T.StructType([
    T.StructField("drinker", T.StringType()),
    T.StructField("bar", T.StringType()),
    T.StructField("times_a_week", T.IntegerType()),
])

LIKES = T.StructType([
    T.StructField("drinker", T.StringType()),
    T.StructField("beer", T.StringType()),
])

SERVES = T.StructType([
    T.StructField("bar", T.StringType()),
    T.StructField("beer", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PAGE_TITLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
])

LINK_LINES = T.StructType([
    T.StructField("line", T.StringType()),
])

# One <book> element of an XML catalogue per row.
BOOK_CATALOG = T.StructType([
    T.StructField("book_no", T.LongType()),
    T.StructField("element", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "pub_records": PUB_RECORDS,
    "dump_lines": DUMP_LINES,
    "book_catalog": BOOK_CATALOG,
    "viewers": VIEWERS,
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "rating_docs": RATING_DOCS,
    "drinker": DRINKER,
    "frequents": FREQUENTS,
    "likes": LIKES,
    "serves": SERVES,
    "page_titles": PAGE_TITLES,
    "link_lines": LINK_LINES,
}
