"""Properties: text decoding against Python's own, order and partition independence."""

from __future__ import annotations

import html
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.text import clean_xml_text, decode_references, latin1_entities
from strata.operators.append import rows_to_insert
from strata.operators.dedup import first_per_key
from strata.plans import bibliography as B
from strata.plans import preferences as P
from strata.sources.bibliography import shred_articles, shred_authorship, shred_inproceedings
from strata.sources.tables import read_table, read_tables

NAMES = sorted(latin1_entities())
PLAIN = st.text(alphabet="abcXYZ &;#<>/ é\t", min_size=0, max_size=6)


def _reference():
    named = st.sampled_from(NAMES).map(lambda n: f"&{n};")
    code = st.integers(min_value=32, max_value=0x2FFF).filter(lambda c: not 0x7F <= c <= 0x9F)
    numeric = st.one_of(code.map(lambda c: f"&#{c};"), code.map(lambda c: f"&#x{c:X};"))
    return st.one_of(named, numeric)


TEXTS = st.lists(st.lists(st.one_of(PLAIN, _reference()), max_size=8).map("".join),
                 min_size=1, max_size=60)


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_references_decode_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(decode_references(F.col("s")).alias("d")).collect()]
    assert got == [html.unescape(t) for t in texts]


def test_clean_text_examples(spark):
    rows = [("  H<sub>2</sub>O &amp; <i>Öl</i> ",), ("&Ouml;z &amp;ouml;",), ("\tplain\n",), (None,)]
    got = [r.c for r in spark.createDataFrame(rows, "s string")
           .select(clean_xml_text(F.col("s")).alias("c")).collect()]
    assert got == ["H2O & Öl", "Öz &ouml;", "plain", None]


def test_first_per_key_ignores_arrival_order(spark):
    rng = random.Random(11)
    rows = [(f"k{rng.randrange(40)}", pos, f"v{pos}") for pos in rng.sample(range(10_000), 500)]
    expected = {}
    for k, pos, v in sorted(rows, key=lambda r: r[1]):
        expected.setdefault(k, (k, pos, v))
    for parts in (1, 7):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k string, pos long, v string").repartition(parts)
        got = {r.k: tuple(r) for r in first_per_key(df, ["k"], "pos").collect()}
        assert got == expected


def test_insert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 9), ("c", 3)], "k string, v int")
    new = rows_to_insert(target, batch, ["k"])
    assert [tuple(r) for r in new.collect()] == [("c", 3)]
    assert rows_to_insert(target.unionByName(new), batch, ["k"]).count() == 0


def test_answers_do_not_depend_on_partition_count(spark, sf001):
    records = read_table(spark, sf001, "pub_records")
    prefs = read_tables(spark, sf001, "drinker", "frequents", "likes", "serves")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            art, inp = shred_articles(records), B.tag_areas(shred_inproceedings(records))
            auth = shred_authorship(records)
            results.append((
                [tuple(r) for r in B.top_area_authors(art, inp, auth).collect()],
                sorted(tuple(r) for r in B.avg_collaborators(art, inp, auth).collect()),
                sorted(r.drinker for r in P.every_suitable_bar(*prefs).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0][0] == results[1][0]
    assert results[0][2] == results[1][2]
    for a, b in zip(results[0][1], results[1][1]):
        assert a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9


def test_coauthor_pairs_are_symmetric(spark, sf0001):
    records = read_table(spark, sf0001, "pub_records")
    pairs = B.coauthor_pairs(shred_articles(records), shred_inproceedings(records),
                             shred_authorship(records))
    flipped = pairs.select("decade", F.col("au2").alias("au1"), F.col("au1").alias("au2"))
    assert pairs.exceptAll(flipped).count() == 0
    assert pairs.count() == pairs.distinct().count()
