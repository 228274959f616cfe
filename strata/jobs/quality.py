"""Record validation job: ``job(spark, data_dir)`` over pub_records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.quality import quality_report, record_defects
from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sources.tables import read_table


def bibliography_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per kind; the defective records are written to a quarantine table."""
    records = read_table(spark, data_dir, "pub_records")
    path = f"{new_run_dir(spark, 'record-quarantine')}/defective_records"
    write_table(record_defects(records), path)
    return quality_report(spark.read.parquet(path))


def defective_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with at least one defect, with the list of its defects."""
    return record_defects(read_table(spark, data_dir, "pub_records"))
