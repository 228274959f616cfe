"""Co-authorship distances and movie recommendations against plain recomputation."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET

import pytest

from strata.jobs import catalog as JC
from strata.plans.bibliography import coauthor_distances
from strata.sources.tables import read_table


def test_distances_match_breadth_first_search(spark):
    rng = random.Random(3)
    rows = [(f"p{p}", f"a{rng.randrange(60):02}") for p in range(45) for _ in range(rng.choice([1, 2, 3]))]
    rows += [("big", f"a{i:02}") for i in range(8)] + [("far1", "x"), ("far1", "y"), ("solo", "z")]
    df = spark.createDataFrame(rows, "pubkey string, author string")
    near = {}
    for p, _ in rows:
        team = {a for q, a in rows if q == p}
        for a in team:
            near.setdefault(a, set()).update(team)
    for start in ("a00", "x", "z", "nobody"):
        want, frontier, n = {}, {start} & set(near), 0
        while frontier:
            want |= dict.fromkeys(frontier, n)
            frontier, n = set().union(*(near[a] for a in frontier)) - set(want), n + 1
        assert {r.author: r.distance for r in coauthor_distances(df, start).collect()} == want


def test_distances_start_at_the_busiest_author(spark):
    df = spark.createDataFrame([("p", "b"), ("q", "b"), ("p", "a"), ("r", "a"), ("r", "c")], "pubkey string, author string")
    assert {tuple(r) for r in coauthor_distances(df).collect()} == {("a", 0), ("b", 1), ("c", 1)}
    assert coauthor_distances(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comments_match_an_xml_parser(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want, book_id = [], 1
    for r in read_table(spark, d, "book_catalog").orderBy("book_no").collect():
        book = ET.fromstring(r.element)
        for c in book.iter("userComment"):
            rating = (c.get("rating") or "").strip()
            want.append((book_id, int(rating) if rating.isdigit() else None, "".join(c.itertext()).strip()))
        book_id += 1 + len(book.findall("author"))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in JC.catalog_comments(spark, d).collect())
