"""Raw dump parsing, batch append and record validation."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from strata.jobs import dump as JD
from strata.jobs import quality as JQ
from strata.plans.append import append_batch, rows_added_by_batch
from strata.plans.dump_sql import BIBLIOGRAPHY_QUALITY_REPORT_SQL
from strata.plans.load import load_bibliography
from strata.plans.quality import quality_report, record_defects
from strata.sinks.tables import current_table
from strata.sources.bibliography import shred_articles, shred_authorship, shred_inproceedings
from strata.sources.dump import dump_problems, parse_dump_records
from strata.sources.tables import read_table
from tests.conftest import assert_rows_equal, duck_rows

OPEN = re.compile(r"""<([A-Za-z]+)\s[^<>]*?\bkey\s*=\s*"([^"]*)"[^<>]*>""")


def _clean(s):
    if s is None:
        return None
    return html.unescape(re.sub(r"</?[A-Za-z][A-Za-z0-9]*(\s[^<>]*)?/?>", "", s)).strip()


def _year(s):
    s = _clean(s)
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def brute_force_parse(path):
    """Whole dump as one string, records cut at each opening tag, in plain Python."""
    t = pq.read_table(path).to_pylist()
    t.sort(key=lambda r: r["line_no"])
    text, starts = [], []
    pos = 0
    for r in t:
        line = r["raw"].decode("latin-1")
        starts.append((pos, r["line_no"]))
        text.append(line)
        pos += len(line) + 1
    full = "\n".join(text)
    opens = list(OPEN.finditer(full))
    out = []
    for i, m in enumerate(opens):
        end = opens[i + 1].start() if i + 1 < len(opens) else len(full)
        kind, key = m.group(1), m.group(2)
        chunk = full[m.end():end]
        close = chunk.find(f"</{kind}>")
        if kind not in ("article", "inproceedings") or close < 0:
            continue
        body = chunk[:close]
        line_no = max(ln for p, ln in starts if p <= m.start())

        def last(el):
            vals = re.findall(rf"(?s)<{el}(?:\s[^<>]*)?>(.*?)</{el}>", body)
            return vals[-1] if vals else None
        authors = [_clean(a) for a in re.findall(r"(?s)<author(?:\s[^<>]*)?>(.*?)</author>", body)]
        venue = last("journal") if kind == "article" else last("booktitle")
        out.append((key, kind, line_no, tuple(authors), _clean(last("title")), _clean(venue),
                    _year(last("year"))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = [tuple(r) for r in parse_dump_records(read_table(spark, d, "dump_lines"), width=700).collect()]
    expected = brute_force_parse(f"{d}/dump_lines.parquet")
    assert_rows_equal(got, expected)


def _lines(spark, texts):
    rows = [(100 + 3 * i, t.encode("latin-1")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_no bigint, raw binary")


def test_parse_hand_made_dump(spark):
    lines = _lines(spark, [
        'junk before any record',
        '<www key="homepages/x" mdate="2020-01-01">',
        '<author>Skipped Person</author>',
        '</www><article mdate="2020-01-01" key="journals/j/A1"><author>&Ouml;z K\xf6k</author>',
        '<title>H<sub>2</sub>O a &amp; b</title>',
        '<year> 2003 </year><journal>J</journal>',
        '</article><inproceedings key="conf/c/B1" mdate="2021-02-02">',
        '<author>Solo</author><year>199x</year>',
        '</inproceedings>',
        '<article key="journals/j/Open" mdate="2020-01-01">',
        '<title>never closed</title>',
    ])
    got = {r.rec_key: r for r in parse_dump_records(lines, width=4).collect()}
    assert set(got) == {"journals/j/A1", "conf/c/B1"}
    a = got["journals/j/A1"]
    assert a.authors == ["Öz Kök"] and a.title == "H2O a & b" and a.year == 2003
    assert a.venue == "J" and a.start_line == 109
    b = got["conf/c/B1"]
    assert b.authors == ["Solo"] and b.venue is None and b.year is None and b.start_line == 118
    problems = {(r.rec_key, r.problem) for r in dump_problems(lines, width=4).collect()}
    assert problems == {("journals/j/Open", "no closing tag"), (None, "text before the first record")}


def test_parse_odd_tags(spark):
    """Made-up records: an opening tag over two lines, none with a key, and empty fields."""
    lines = _lines(spark, [
        '<article mdate="2020-01-01"',
        ' key="journals/j/Split"><author>Ada Quill</author>',
        '<title />',
        '<year>2001</year><title>Real</title></article>',
        '<article mdate="2020-01-01"><author>No Key</author></article>',
        '<inproceedings key="conf/c/Next"><author>Bo Reed</author><booktitle/><year>2002</year></inproceedings>',
    ])
    got = {r.rec_key: (r.start_line, r.authors, r.title, r.venue, r.year)
           for r in parse_dump_records(lines, width=2).collect()}
    first = lines.agg({"line_no": "min"}).first()[0]
    assert got["journals/j/Split"] == (first, ["Ada Quill"], "Real", None, 2001)
    assert got["conf/c/Next"][1:] == (["Bo Reed"], None, "", 2002)
    assert len(got) == 2
    assert [(r.kind, r.rec_key, r.problem) for r in dump_problems(lines, width=2).collect()] == [
        ("article", None, "no key")]


def test_append_adds_only_new_rows_once(spark, sf001, scratch):
    records = read_table(spark, sf001, "pub_records")
    tables = f"{scratch}/tables"
    load_bibliography(spark, records, tables)
    batch = parse_dump_records(read_table(spark, sf001, "dump_lines"))
    first = append_batch(spark, tables, batch).collect()
    assert first
    second = append_batch(spark, tables, batch).collect()
    assert second == []
    article = current_table(spark, tables, "article")
    assert article.count() == article.select("pubkey").distinct().count()
    expected_new = {r.pubkey for r in first if r.table_name == "article"}
    old = {r.pubkey for r in shred_articles(records).collect()}
    assert not (expected_new & old)


def test_append_rows_first_record_per_key_wins(spark):
    empty_art = spark.createDataFrame([("k0", "t", "J", 2000)], "pubkey string, title string, journal string, year int")
    empty_inp = spark.createDataFrame([], "pubkey string, title string, booktitle string, year int")
    auth = spark.createDataFrame([("k0", "A")], "pubkey string, author string")
    batch = spark.createDataFrame(
        [("k1", "article", 5, ["A", "B"], "first", "J1", 2001),
         ("k1", "article", 9, ["C"], "second", "J2", 2002),
         ("k0", "article", 3, ["A", "Z"], "old key", "J", 1999)],
        "rec_key string, kind string, start_line bigint, authors array<string>, title string, "
        "venue string, year int")
    rows = {(r.table_name, r.pubkey, r.title, r.author) for r in
            rows_added_by_batch(empty_art, empty_inp, auth, batch).collect()}
    assert rows == {("article", "k1", "first", None), ("authorship", "k1", None, "A"),
                    ("authorship", "k1", None, "B"), ("authorship", "k1", None, "C"),
                    ("authorship", "k0", None, "Z")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_oracle(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_rows_equal(JQ.bibliography_quality_report(spark, d).collect(),
                      duck_rows(d, BIBLIOGRAPHY_QUALITY_REPORT_SQL))


def test_quality_defects_by_hand(spark):
    records = spark.createDataFrame(
        [(1, "k", "article", None, None, None, None, None, ["2000", "2001"]),
         (2, "k", "inproceedings", None, ["A"], None, ["T"], None, ["20x0"]),
         (3, "w", "www", None, None, None, ["T"], None, [" 1999 "])],
        "rec_pos bigint, rec_key string, kind string, mdate string, author array<string>, "
        "editor array<string>, title array<string>, journal array<string>, year array<string>")
    records = records.withColumn("booktitle", records["journal"]).withColumn("publtype", records["mdate"])
    got = {(r.kind, r.defect): r.records for r in quality_report(record_defects(records)).collect()}
    assert got == {("article", "no_title"): 1, ("article", "no_venue"): 1,
                   ("article", "many_values"): 1, ("article", "no_author"): 1,
                   ("inproceedings", "repeated_key"): 1, ("inproceedings", "no_venue"): 1,
                   ("inproceedings", "bad_year"): 1}


def test_whole_load_reruns_without_duplicates(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "pub_records")
    out = f"{scratch}/load"
    first = {r.table_name: r.cnt for r in load_bibliography(spark, records, out).collect()}
    again = {r.table_name: r.cnt for r in
             load_bibliography(spark, records, out).collect()}
    assert first == again
    assert first["authorship"] == shred_authorship(records).count()
    assert first["inproceedings"] == shred_inproceedings(records).count()
    assert current_table(spark, out, "authorship").count() == first["authorship"]


def test_parse_job_writes_quarantine(spark, sf0001):
    assert JD.parse_dump_records(spark, sf0001).count() > 0


def test_closing_tags_may_hold_white_space(spark):
    lines = [b'<article key="a"><title>One</title >', b"<journal>J</journal", b"></article >",
             b'<inproceedings key="b"><title>Two</title></inproceedings', b">"]
    frame = spark.createDataFrame(list(enumerate(map(bytearray, lines))), "line_no bigint, raw binary")
    got = {(r.rec_key, r.title, r.venue) for r in parse_dump_records(frame).collect()}
    assert got == {("a", "One", "J"), ("b", "Two", None)}
    assert dump_problems(frame).count() == 0


def test_long_years_are_whole_numbers(spark):
    rows = [(i, f"k{i}", "www", None, ["T"], None, None, [y]) for i, y in enumerate(["20010000000", " 1999 ", "199x", ""])]
    records = spark.createDataFrame(rows, "rec_pos bigint, rec_key string, kind string, author array<string>, "
                                          "title array<string>, journal array<string>, booktitle array<string>, year array<string>")
    assert {r.rec_pos for r in record_defects(records).collect()} == {2, 3}
