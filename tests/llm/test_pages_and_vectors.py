"""Page archives by exact round trip, and vector search against brute force. All rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm import posting_lists, warc

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"


def test_pages_with_record_lines_inside_survive(spark, scratch):
    same = "<p>shared</p>" * 20
    pages = [(1, "http://a/é", "plain"), (2, "http://b", f"x {RECORD}{RECORD} y" * 3), (3, None, None),
             (4, "http://c\r\nX: 1", RECORD), (5, "http://d", same), (6, "http://e", same), (7, "http://f", "plain"),
             (8, "http://g", "ü" * 90_000 + "WARC/1.1\r\n")]
    warc.write_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), f"{scratch}/w")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # records cross the splits
    try:
        records = warc.read_records(spark, f"{scratch}/w", {
            "size": F.octet_length, "digest": lambda p: F.sha2(p, 256), "payload": lambda p: p}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = spark.createDataFrame(records)
    got = {r.page_id: r for r in warc.page_report(rows).collect()}
    assert len(records) == len(got) == len(pages)
    for page_id, _, html in pages:
        assert got[page_id].payload_bytes == len((html or "").encode())
        assert (got[page_id].record_type, got[page_id].refers_to) == (
            ("revisit", 5) if page_id == 6 else ("response", None))
    assert sorted(r.payload for r in records) == sorted("" if i == 6 else h or "" for i, _, h in pages)


def test_files_of_both_versions_are_read(spark, scratch):
    """Also where one record holds the other version's line, or only its start."""
    def record(version: str, payload: str) -> str:
        block = f"HTTP/1.1 200 OK\r\n\r\n{payload}"
        return f"WARC/{version}\r\nWARC-Type: response\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    payloads = ["old", record("1.1", "inside"), "about WARC/1.0 and WARC/1.", ""]
    for name, versions in (("old", ["1.0"] * 4), ("mixed", ["1.0", "1.1", "1.1", "1.0"])):
        text = "".join(record(v, p) for v, p in zip(versions, payloads))
        spark.createDataFrame([(text[:-1],)], "t string").coalesce(1).write.text(f"{scratch}/{name}")
        got = warc.read_records(spark, f"{scratch}/{name}", {"payload": lambda p: p}).orderBy("offset").collect()
        assert [r.payload for r in got] == payloads
        assert all(r.head.startswith("WARC-Type: response") for r in got)
        assert [text[r.offset:r.offset + 8] for r in got] == [f"WARC/{v}" for v in versions]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 12)).astype("<f4") * rng.uniform(0.5, 2, (1500, 1)).astype("<f4")
    vectors[700:760] = vectors[0]  # ties
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id bigint, embedding array<float>")
    index = posting_lists.build_index(table, list_size=100)
    got = {}
    for r in posting_lists.search(spark, index, table.where("vec_id % 20 = 0"), k=10, group_rows=150).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    found = 0
    exact = vectors.astype(float)
    for q in range(0, 1500, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        assert sorted(got[q]) == list(range(1, 11))
        found += len(set(best.tolist()) & {v for v, _ in got[q].values()})
        assert all(np.isclose(s, scores[v]) for v, s in got[q].values())
    assert found >= 0.9 * 750
    assert posting_lists.search(spark, posting_lists.build_index(table.limit(0)), table).count() == 0


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(5)], "vec_id bigint, embedding array<float>")
    got = posting_lists.search(spark, posting_lists.build_index(table), table, k=20).groupBy("query_id").count()
    assert {tuple(r) for r in got.collect()} == {(i, 4) for i in range(5)}
