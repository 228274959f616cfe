"""Dump jobs: ``job(spark, data_dir)`` over the raw dump_lines (and pub_records) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.lineage import reliable_checkpoint
from strata.plans import history, refresh
from strata.plans.append import append_batch
from strata.plans.load import load_bibliography
from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sources import dump
from strata.sources.tables import read_table


def parse_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and papers recovered from the raw lines; unparsable records go to quarantine.

    The lines are cut and assigned to records once; the checkpointed records
    feed both the quarantine table and the parsed papers.
    """
    lines = read_table(spark, data_dir, "dump_lines")
    segments = reliable_checkpoint(dump.dump_segments(lines))
    records = reliable_checkpoint(dump.records_from_segments(segments))
    write_table(dump.problems_from(records, segments),
                f"{new_run_dir(spark, 'dump-quarantine')}/problems")
    return dump.papers_from_records(records)


def append_dump_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pub_records into fresh tables, then append the newer dump's new rows.

    The parsed dump is checkpointed, because each table's append reads it again.
    Returns the added rows.
    """
    tables_dir = new_run_dir(spark, "bibliography-append")
    load_bibliography(spark, read_table(spark, data_dir, "pub_records"), tables_dir)
    batch = reliable_checkpoint(dump.parse_dump_records(read_table(spark, data_dir, "dump_lines")))
    return append_batch(spark, tables_dir, batch)


def dump_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the raw dump that cannot be parsed, and text outside any record."""
    return dump.dump_problems(read_table(spark, data_dir, "dump_lines"))


def refresh_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pub_records with their dates, then apply the newer dump; return the papers it changed."""
    out_dir = new_run_dir(spark, "bibliography-refresh")
    refresh.load_dated_bibliography(spark, read_table(spark, data_dir, "pub_records"), out_dir)
    records = dump.dump_records(read_table(spark, data_dir, "dump_lines"))
    return refresh.refresh_bibliography(spark, out_dir, dump.papers_from_records(records, keep=["idx", "mdate"]))


def paper_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each paper in pub_records and the newer dump, with the time it was valid."""
    out_dir = new_run_dir(spark, "paper-history")
    history.start_history(spark, history.stored_observations(read_table(spark, data_dir, "pub_records")), out_dir)
    papers = dump.papers_from_records(dump.dump_records(read_table(spark, data_dir, "dump_lines")), keep=["idx", "mdate"])
    history.extend_history(spark, history.dump_observations(papers), out_dir)
    return history.history_tables(spark, out_dir).read("history")
