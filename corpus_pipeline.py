"""Prepare a document table for training: filter, deduplicate, mix and encode.

Each stage works on what the one before it kept, and its result is written before
the next begins, so a failed run loses one stage at most. All stages but the last
return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, line_rules, mixing, quality, simhash
from strata.llm.queries import read, tokenizer_file
from strata.session import new_run_dir

#: Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.3


def guarded(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage reads, and the whole row beside them, safe from columns that it adds."""
    return docs.select(*needed, F.struct(*docs.columns).alias("_row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the stored labels, accepts."""
    model = quality.train_quality(docs, read(spark, sf_dir, "labels"))
    rows = guarded(docs, "text")
    return (rows.withColumn("_score", quality.quality_score(rows, model))
            .where(F.col("_score") >= LEAST_QUALITY).select("_row.*"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    kept = line_rules.apply_line_rules(guarded(docs, "doc_id", "source", "text")).where("rules.kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    return kept.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group, that with the smallest id; a null id comes last.

    A row is known by its id and its text, so different texts with one id are judged
    on their own, and of rows that repeat both, one stays. The others' keys are written first, so
    that Spark knows their size when it plans the join. Only rows that occur more than once are gathered
    by key.
    """
    rows = guarded(docs, "text").withColumn("_key", F.struct(
        F.coalesce("_row.doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("hash")))
    path = new_run_dir(spark, "near-duplicates")
    groups = simhash.simhash_groups(rows.select("_key", "text"), id_col="_key")
    (groups.groupBy("_key").agg(F.count("*").alias("n"), F.first("component_id").alias("first"))
     .where("n > 1 OR _key > first").select("_key", (F.col("_key") > F.col("first")).alias("dropped"))
     .write.parquet(path))
    marked = spark.read.parquet(path)
    kept = rows.join(marked, "_key", "left_anti").select("_row.*")
    repeated = marked.where("NOT dropped")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with a quarter of all tokens, in which sources, languages and topics have flattened shares."""
    rows = guarded(docs, "doc_id", "source", "lang")
    return mixing.mix_documents(rows, text="_row.text").where("sampled").select("_row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers, and their number."""
    made = bpe.encode_column(docs, tokenizer_file(), fields="n_tokens bigint, ids binary",
                             summarise=lambda ids, decoded: (len(ids) // 4, ids))
    return docs.select("doc_id", "source", "lang", made.alias("x")).select("doc_id", "source", "lang", "x.*")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; the result of each is written and read again."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
