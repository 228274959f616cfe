"""Streaming jobs: stopping and restarting from saved progress gives the batch answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from strata.jobs import streams as JS
from strata.plans.documents import doc_label_counts, doc_label_ratings
from strata.plans.graph import link_counts
from strata.sources.adjacency import adjacency_edges
from strata.sources.bibliography import shred_articles, shred_authorship, shred_inproceedings
from strata.sources.tables import read_table
from strata.streaming.bibliography import start_bibliography_stream, streamed_tables
from strata.streaming.counts import (
    label_counts_table,
    link_counts_table,
    start_label_count_stream,
    start_link_count_stream,
)
from tests.conftest import assert_rows_equal


def _split(src: str, out_dir: str, parts: int, reverse: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files; ``reverse`` puts later rows in earlier files."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(out_dir, exist_ok=True)
    names = []
    for i, chunk in enumerate(chunks):
        name = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(chunk, name)
        names.append(name)
    return names


def _stage(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        os.link(f, f"{source}/{os.path.basename(f)}")


def _run(queries):
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()


def test_bibliography_stream_restarts(spark, sf001, scratch):
    files = _split(f"{sf001}/pub_records.parquet", f"{scratch}/parts", 4, reverse=True)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/tables", f"{scratch}/ckpt"
    _stage(files[:2], source)
    _run(start_bibliography_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    _stage(files[2:], source)
    _run(start_bibliography_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    _run(start_bibliography_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    records = read_table(spark, sf001, "pub_records")
    tables = streamed_tables(spark, out)
    assert_rows_equal(tables["article"].collect(), shred_articles(records).collect())
    assert_rows_equal(tables["inproceedings"].collect(), shred_inproceedings(records).collect())
    assert_rows_equal(tables["authorship"].collect(), shred_authorship(records).collect())


def test_link_count_stream_restarts(spark, odd, scratch):
    files = _split(f"{odd}/link_lines.parquet", f"{scratch}/parts", 3)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(files[:1], source)
    _run(start_link_count_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    _stage(files[1:], source)
    _run(start_link_count_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    expected = link_counts(adjacency_edges(read_table(spark, odd, "link_lines")))
    assert_rows_equal(link_counts_table(spark, out).collect(), expected.collect())
    rejected = spark.read.parquet(f"{out}/rejected_lines")
    assert rejected.count() == rejected.distinct().count()


def test_label_count_stream_restarts(spark, sf001, scratch):
    files = _split(f"{sf001}/rating_docs.parquet", f"{scratch}/parts", 3)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(files[:2], source)
    _run(start_label_count_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    _stage(files[2:], source)
    _run(start_label_count_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    _run(start_label_count_stream(spark, source, out, ckpt, max_files_per_trigger=1))
    expected = doc_label_counts(doc_label_ratings(read_table(spark, sf001, "rating_docs")))
    assert_rows_equal(label_counts_table(spark, out).collect(), expected.collect(), ordered=True)


def test_stream_job_continues_in_its_folder(spark, sf0001, scratch):
    first = {tuple(r) for r in JS.stream_link_counts(spark, sf0001, f"{scratch}/links").collect()}
    again = [tuple(r) for r in JS.stream_link_counts(spark, sf0001, f"{scratch}/links").collect()]
    assert first and len(again) == len(first) and set(again) == first


def test_stream_jobs_on_stored_tables(spark, sf0001):
    records = read_table(spark, sf0001, "pub_records")
    assert_rows_equal(JS.stream_bibliography_load(spark, sf0001).collect(),
                      shred_articles(records).collect())
    edges = adjacency_edges(read_table(spark, sf0001, "link_lines"))
    assert_rows_equal(JS.stream_link_counts(spark, sf0001).collect(), link_counts(edges).collect())
