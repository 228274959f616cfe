"""Shred a nested XML book catalogue into linked books, authors and comments tables.

Each ``<book ISBN="...">`` holds a title, any number of ``<author firstname=".."
lastname=".."/>``, a price and optional ``<comments>`` with rated ``<userComment>``
entries. Books and authors draw ids from one counter in document order: a book takes
the next id and its authors those after it, so two books with one author each get ids
1 and 3, their authors 2 and 4.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import trim_space, whole_number
from strata.operators.ordering import number_in_file_order, number_in_order, with_file_order

BOOK = T.StructType([
    T.StructField("_ISBN", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.ArrayType(T.StructType([T.StructField("_firstname", T.StringType()),
                                                      T.StructField("_lastname", T.StringType())]))),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("comments", T.StructType([T.StructField("userComment", T.ArrayType(T.StructType([
        T.StructField("_rating", T.StringType()), T.StructField("_VALUE", T.StringType())])))])),
])


class Catalog(NamedTuple):
    books: DataFrame
    authors: DataFrame
    comments: DataFrame


def shred_catalog(spark: SparkSession, path: str, row_tag: str = "book", start: int = 1) -> Catalog:
    """The tables of the catalogue file(s) at ``path`` (see :func:`_tables`).

    The XML reader gives one row per book; ids come from a running count in file order.
    """
    raw = spark.read.format("xml").option("rowTag", row_tag).schema(BOOK).load(path)
    return _tables(number_in_file_order(with_file_order(raw).withColumn("_entities", _entities("author")),
                                        "id", start, weight="_entities"))


def shred_elements(elements: DataFrame, start: int = 1) -> Catalog:
    """The tables of a catalogue stored as (book_no, element), one ``<book>`` element a row.

    ``book_no`` gives the document order.
    """
    raw = elements.select("book_no", F.from_xml("element", BOOK).alias("b"))
    sized = raw.select("book_no", _entities("b.author").alias("_entities"))
    ids = number_in_order(sized, "book_no", "id", start, weight="_entities")
    return _tables(raw.join(ids, "book_no").select("id", "b.*"))


def _entities(authors: str) -> Column:
    return F.lit(1) + F.coalesce(F.array_size(authors), F.lit(0))


def _tables(numbered: DataFrame) -> Catalog:
    """books(id, isbn, title, author, price), authors(id, first, last, book), comments(book_id, rating, text).

    ``books.author`` is the id of the book's first author (NULL when the book has none) and
    ``authors.book`` the id of the author's book. A comment's rating is NULL if it is missing or
    not a whole number, and its text '' if it is blank.
    """
    books = numbered.select("id", F.col("_ISBN").alias("isbn"), F.trim("title").alias("title"),
                            F.when(F.array_size("author") > 0, F.col("id") + 1).alias("author"), "price")
    authors = (numbered.select(F.col("id").alias("book"), F.posexplode("author").alias("pos", "a"))
               .select((F.col("book") + 1 + F.col("pos")).alias("id"), F.col("a._firstname").alias("first"),
                       F.col("a._lastname").alias("last"), "book"))
    comments = (numbered.select(F.col("id").alias("book_id"), F.explode("comments.userComment").alias("c"))
                .select("book_id", whole_number(F.col("c._rating")).alias("rating"),
                        trim_space(F.coalesce("c._VALUE", F.lit(""))).alias("text")))
    return Catalog(books, authors, comments)
