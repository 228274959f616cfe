"""The operators applied to stored tables: ``job(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (bpe, fill_middle, language, line_rules, lm_scoring, mixing, packed_ids, packing,
                        posting_lists, quality, ranked_search, simhash, warc)
from strata.session import new_run_dir
from strata.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = WORD_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int):
    """CRC-32 of the document id as text, modulo ``divisor``: a fixed split into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and check them from the files."""
    path = new_run_dir(spark, "packed-ids")
    packed_ids.write_packed(read(spark, data_dir, "documents"), tokenizer_file(), path, end_id=1)
    return packed_ids.read_packed(spark, path, "ids_crc32 bigint", packed_ids.checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a classifier learned outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality(docs, read(spark, data_dir, "labels").where(id_remainder(5) > 0))
    return (docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"),
                        quality.quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.simhash_groups(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    models = language.train_languages(docs.where(~id_remainder(4).isin(2, -1)))
    return (docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"),
                        language.predict_language(docs, models).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's ids and of their decoded text."""
    docs = read(spark, data_dir, "documents")

    def digests(ids: bytes, decoded: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    made = bpe.encode_column(docs, tokenizer_file(), summarise=digests,
                             fields="n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", made.alias("x")).select("doc_id", "x.*")


def line_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    checked = line_rules.apply_line_rules(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return checked.select("doc_id", *[f"rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_words",
        "kept")])


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    index = posting_lists.build_index(vectors)
    return posting_lists.search(spark, index, vectors.where("vec_id % 20 = 0"), k=20)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files and describe each page from the files."""
    path = f"{new_run_dir(spark, 'page-archive')}/warc"
    warc.write_pages(read(spark, data_dir, "pages"), path)
    return warc.page_report(warc.read_records(spark, path, {
        "size": F.octet_length, "digest": lambda payload: F.sha2(payload, 256)}))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss difference of every document between good labelled documents and the whole corpus.

    The target set holds all documents labelled as good and not toxic.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    good = (read(spark, data_dir, "labels").where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL")
            .select(F.col("doc_id").alias("good_id")).distinct())
    marked = docs.join(good.hint("merge"), docs["doc_id"] == good["good_id"], "left")
    return lm_scoring.loss_differences(marked, F.col("good_id").isNotNull())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be drawn into the mix, and whether it was."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.mix_documents(docs).drop("text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by the words they share."""
    return ranked_search.search_texts(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), size=2048, end_id=0,
                                  fields="ids_crc32 bigint", give=packing.checksum)


def middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, and restored again, as digests."""
    made = fill_middle.fill_middle(fields="output_sha256 string, restored_sha256 string", give=fill_middle.digests)
    return read(spark, data_dir, "documents").select("doc_id", made.alias("x")).select("doc_id", "x.*")
