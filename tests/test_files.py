"""File sources whose order matters: numbered text lines and the XML book catalogue."""

from __future__ import annotations

import os

from strata.sources.catalog import shred_catalog
from strata.sources.documents import read_documents
from strata.sources.tables import read_table
from strata.sources.textfile import numbered_lines
from tests.conftest import assert_rows_equal


def test_line_numbers_hold_across_many_splits(spark, scratch):
    lines = [f"title_{i}_{'x' * (i % 13)}" for i in range(3000)] + ["", "last"]
    os.makedirs(f"{scratch}/titles")
    for part, chunk in enumerate((lines[:1700], lines[1700:])):
        with open(f"{scratch}/titles/part-{part}.txt", "w") as f:
            f.write("\n".join(chunk) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = numbered_lines(spark, f"{scratch}/titles", column="title")
        assert df.rdd.getNumPartitions() > 10
        got = [tuple(r) for r in df.orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, t) for i, t in enumerate(lines)]


CATALOGUE = """<catalogue>
<book ISBN="k-7"><title>Tide Tables for Gardeners</title><price>41.20</price></book>
<book ISBN="k-8"><title>A Short History of Buttons</title>
  <author firstname="Ilka" lastname="Morn"/><price>8.05</price>
  <comments><userComment rating="5">Fastened my evening.</userComment></comments></book>
<book ISBN="k-9"><title>Maps of Nowhere</title>
  <author firstname="Teo" lastname="Quist"/><price>17.60</price>
  <comments><userComment rating="1">I got lost.</userComment>
    <userComment rating="3">Fine paper.</userComment></comments></book>
</catalogue>
"""


def test_catalogue_shares_one_id_counter(spark, scratch):
    path = f"{scratch}/catalogue.xml"
    with open(path, "w") as f:
        f.write(CATALOGUE)
    cat = shred_catalog(spark, path)
    books = sorted((r.id, r.isbn, r.title, r.author) for r in cat.books.collect())
    assert books == [(1, "k-7", "Tide Tables for Gardeners", None), (2, "k-8", "A Short History of Buttons", 3),
                     (4, "k-9", "Maps of Nowhere", 5)]
    assert sorted(tuple(r) for r in cat.authors.collect()) == [(3, "Ilka", "Morn", 2), (5, "Teo", "Quist", 4)]
    assert sorted(tuple(r) for r in cat.comments.collect()) == [
        (2, 5, "Fastened my evening."), (4, 1, "I got lost."), (4, 3, "Fine paper.")]


def test_documents_round_trip_through_json(spark, sf0001, scratch):
    docs = read_table(spark, sf0001, "rating_docs")
    docs.write.json(f"{scratch}/docs")
    back = read_documents(spark, f"{scratch}/docs")
    assert back.columns == docs.columns
    assert_rows_equal(back.collect(), docs.collect())
