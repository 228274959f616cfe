"""Loading a dump from a file, and refreshing tables with a newer dump, on small made-up dumps."""

from __future__ import annotations

from strata.plans.dump_load import load_dump_file, stored_rows
from strata.plans import history
from strata.plans.refresh import dated_tables, load_dated_bibliography, refresh_bibliography
from strata.sinks.tables import current_table

# Made up for the test, with deliberate damage: text between records, a missing closing tag and
# a blank key.
DUMP = """<article mdate='2020-01-01' key='j/1'><author n="1">Ren&#x000000E9; Oak</author><title>Wide
open</title><year>2001</year></article>

stray words
<inproceedings
 key="c/1"><author>Ida Fen</author><author></author><title/><booktitle>VLDB</booktitle><year>20x1</year></inproceedings><article key="j/1">
<author>Late Elm</author><title>Second</title></article>
<article key="j/2"><title>Never closed</title>
<www key="w/1"><author>Not Kept</author></www>
<article key=" "><title>Blank key</title></article>
<article key="j/3"><title>\xc5ngstr\xf6m</title><journal>J</journal><journal>K</journal></article>
"""
ROWS = {("article", "j/1", "Wide\nopen", None, 2001, None), ("article", "j/3", "\xc5ngstr\xf6m", "K", None, None),
        ("inproceedings", "c/1", "", "VLDB", None, None),
        ("authorship", "j/1", None, None, None, "Ren\xe9 Oak"), ("authorship", "j/1", None, None, None, "Late Elm"),
        ("authorship", "c/1", None, None, None, "Ida Fen")}


def test_file_in_many_splits_gives_the_stated_rows(spark, scratch):
    with open(f"{scratch}/dump.xml", "w", encoding="latin-1") as f:
        f.write(DUMP)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = load_dump_file(spark, f"{scratch}/dump.xml", f"{scratch}/tables")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == ROWS and len(rows) == len(ROWS)
    problems = {(r.start_line, r.kind, r.problem) for r in current_table(spark, f"{scratch}/tables", "problems").collect()}
    assert problems == {(1, "article", "text after the record"), (8, "article", "no closing tag"),
                        (10, "article", "no key")}


def test_a_second_load_replaces_the_first(spark, scratch):
    for text in (DUMP, '<article key="j/9"><title>Only</title></article>\n', ""):
        with open(f"{scratch}/dump.xml", "w", encoding="latin-1") as f:
            f.write(text)
        load_dump_file(spark, f"{scratch}/dump.xml", f"{scratch}/tables")
        keys = {r.pubkey for r in stored_rows(spark, f"{scratch}/tables").collect()}
        assert keys == {DUMP: {"j/1", "j/3", "c/1"}, "": set()}.get(text, {"j/9"})


RECORDS = ("rec_pos bigint, rec_key string, kind string, mdate string, author array<string>, title array<string>, "
           "journal array<string>, booktitle array<string>, year array<string>")
BATCH = ("rec_key string, kind string, start_line bigint, idx int, mdate string, authors array<string>, title string, "
         "venue string, year int")


def test_refresh_replaces_only_older_papers(spark, scratch):
    records = spark.createDataFrame([
        (1, "k", "article", "2010-01-01", ["Ann", "Bob"], ["Old"], ["J"], None, ["2000"]),
        (2, "k", "inproceedings", "2010-01-01", ["Cid"], ["Talk"], None, ["VLDB"], ["2000"]),
        (3, "m", "article", "2015-01-01", ["Dee"], ["Stays"], ["J"], None, ["2001"])], RECORDS)
    batch = spark.createDataFrame([
        ("k", "article", 5, 1, "2012-01-01", ["Eve", "", "Bob", "Eve"], "Newer", None, None),
        ("k", "article", 9, 1, "2011-01-01", ["Fay"], "Between", "J", 2000),
        ("m", "article", 10, 1, "2015-01-01", [], "Same day", "J", 2001),
        ("n", "inproceedings", 11, 1, None, [], "First", "ICDE", 2003),
        ("n", "inproceedings", 11, 2, None, [], "Second", "ICDE", 2004)], BATCH)
    out = f"{scratch}/tables"
    load_dated_bibliography(spark, records, out, buckets=7)
    tables = dated_tables(spark, out)
    before = tables.versions()[0]
    got = {tuple(tuple(x) if isinstance(x, list) else x for x in r)
           for r in refresh_bibliography(spark, out, batch).collect()}
    assert got == {("article", "k", "replaced", "Newer", None, None, ("Bob", "Eve")),
                   ("inproceedings", "n", "added", "Second", "ICDE", 2004, ())}
    assert {(r.pubkey, r.title, r.mdate) for r in tables.read("article").collect()} == {
        ("k", "Newer", "2012-01-01"), ("m", "Stays", "2015-01-01")}
    assert {tuple(r) for r in tables.read("authorship").collect()} == {
        ("article", "k", "Bob"), ("article", "k", "Eve"), ("inproceedings", "k", "Cid"), ("article", "m", "Dee")}
    assert refresh_bibliography(spark, out, batch).count() == 0
    after = tables.versions()[0]
    written = {b for b in after if after[b] != before[b]}
    assert written == set(tables.touched(spark.createDataFrame([("k",), ("n",)], "pubkey string"))) != set(before)


def test_a_replaced_paper_can_lose_the_last_authors_of_its_bucket(spark, scratch):
    records = spark.createDataFrame([(1, "k", "article", "2010-01-01", ["Ann"], ["Old"], ["J"], None, ["2000"])], RECORDS)
    batch = spark.createDataFrame([("k", "article", 5, 1, "2012-01-01", [], "New", None, None)], BATCH)
    load_dated_bibliography(spark, records, f"{scratch}/t")
    assert refresh_bibliography(spark, f"{scratch}/t", batch).count() == 1
    assert dated_tables(spark, f"{scratch}/t").read("authorship").count() == 0
    assert refresh_bibliography(spark, f"{scratch}/t", batch.limit(0)).count() == 0


def test_history_puts_late_versions_in_their_place(spark, scratch):
    records = spark.createDataFrame([
        (1, "k", "article", "2010", ["Bob", "Ann", "Ann", ""], ["A &amp; B"], ["J"], None, ["2000"]),
        (2, "k", "article", "2014", ["Ann", "Bob"], ["A & B"], ["J"], None, ["2000"]),
        (3, "k", "article", "2014", ["Eve"], ["A later record of that day"], ["J"], None, ["2000"]),
        (4, "k", "inproceedings", "2011", None, ["Talk"], ["not this"], ["V"], ["x"])], RECORDS)
    out = f"{scratch}/h"
    history.start_history(spark, history.stored_observations(records), out, buckets=5)
    rows = lambda: {(r.table_name, r.pubkey, r.valid_from, r.valid_to, r.title, r.venue, r.year, tuple(r.authors))
                    for r in history.history_tables(spark, out).read("history").collect()}
    talk = ("inproceedings", "k", "2011", None, "Talk", "V", None, ())
    assert rows() == {talk, ("article", "k", "2010", None, "A & B", "J", 2000, ("Ann", "Bob"))}
    batch = history.dump_observations(spark.createDataFrame([
        ("k", "article", 5, 1, "2012", ["Ann"], "Between", "J", 2000),
        ("k", "article", 6, 1, "2012", ["Ann"], "Second of its day", "J", 2000),
        ("k", "article", 7, 1, "2010", ["Ann"], "Stored before", "J", 2000),
        ("k", "article", 8, 1, None, [], "Undated", None, None),
        ("new", "article", 9, 1, None, [], "Undated", None, None)], BATCH))
    assert history.extend_history(spark, batch, out)
    expected = {talk, ("article", "new", None, None, "Undated", None, None, ()),
                ("article", "k", None, "2010", "Undated", None, None, ()),
                ("article", "k", "2010", "2012", "A & B", "J", 2000, ("Ann", "Bob")),
                ("article", "k", "2012", "2014", "Between", "J", 2000, ("Ann",)),
                ("article", "k", "2014", None, "A & B", "J", 2000, ("Ann", "Bob"))}
    assert rows() == expected
    assert history.extend_history(spark, batch, out) == []
    assert rows() == expected
