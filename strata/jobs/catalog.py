"""Catalogue jobs: ``job(spark, data_dir)`` over the stored book_catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sources.catalog import shred_elements
from strata.sources.tables import read_table


def shred_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book with its authors, one row per author, and one for a book without any."""
    cat = shred_elements(read_table(spark, data_dir, "book_catalog"))
    authors = cat.authors.select(F.col("book").alias("id"), F.col("id").alias("author"), "first", "last")
    return (cat.books.drop("author").join(authors, "id", "left")
            .select("id", "isbn", "title", "author", "first", "last", "price"))


def catalog_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of the books' rated comments."""
    path = f"{new_run_dir(spark, 'catalog')}/comments"
    write_table(shred_elements(read_table(spark, data_dir, "book_catalog")).comments, path)
    return spark.read.parquet(path)
