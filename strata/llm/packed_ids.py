"""Token ids of a corpus in fixed-width packed blocks.

A written corpus is a folder with two tables. ``blocks`` holds runs of whole
documents: every id takes the same number of bits, the fewest that the
vocabulary needs, so the id at any position is found by arithmetic. ``shards``
holds, for each writing task, the number of ids that come before it. Documents
stand in ascending order of their ids.

Spark writes and reads both tables, so they can lie in any store that the
cluster reaches, and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import BpeCodec, byte_letters, read_description

BLOCKS = ("shard int, first bigint, n_ids bigint, width int, doc_ids array<bigint>, "
          "ends array<bigint>, packed binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids of at most ``width`` bits, each in exactly that many bits, lowest bit first."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, without reading what comes before."""
    if width == 16:
        return np.frombuffer(packed, "<u2", count, 2 * start).astype("<u4")
    first, skipped = divmod(start * width, 8)
    raw = np.frombuffer(packed, np.uint8)[first:(start + count) * width // 8 + 1]
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(raw, bitorder="little")[skipped:skipped + count * width].reshape(count, width)
    return np.packbits(bits, bitorder="little").view("<u4")


class LibraryCodec(BpeCodec):
    """Merges words with the tokenizers library's own model."""

    cached_words = 900_000

    def merge(self, words: list[bytes]) -> list[bytes]:
        tokenize, letters = self.library.model.tokenize, byte_letters()
        spelled = [w.decode() if w.isascii() else "".join([letters[b] for b in w]) for w in words]
        return [array("I", [t.id for t in tokenize(w)]).tobytes() for w in spelled]


@lru_cache(maxsize=2)
def library_codec(description: str) -> LibraryCodec:
    """The codec of a description, kept for later tasks of the same worker."""
    return LibraryCodec(description)


def write_packed(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id",
                 text: str = "text", block_ids: int = 1 << 16) -> None:
    """Encode all texts, add ``end_id`` to each, and write them at ``path`` in ascending id order.

    A null text is an empty one. Rows without an id come first; rows with equal
    ids are ordered by their text. A block is closed when it holds ``block_ids``
    ids or more; documents are never divided, so a long one makes its block longer.
    """
    spark = docs.sparkSession
    description = read_description(tokenizer_path)
    shared = spark.sparkContext.broadcast(description)
    largest = max(Tokenizer.from_str(description).get_vocab(with_added_tokens=True).values())
    width = max(largest, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, shard = library_codec(shared.value), TaskContext.get().partitionId()
        first, doc_ids, ends, parts, size = 0, [], [], [], 0

        def closed() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), width)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([first]), pa.array([size]), pa.array([width], pa.int32()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([packed], pa.binary())],
                names=["shard", "first", "n_ids", "width", "doc_ids", "ends", "packed"])

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            for doc_id, ids in zip(batch.column(0).to_pylist(), codec.encode(texts)):
                parts += [ids, end]
                size += len(ids) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= block_ids:
                    yield closed()
                    first, doc_ids, ends, parts, size = first + size, [], [], [], 0
        if doc_ids:
            yield closed()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks"))
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    (sizes.select("shard", F.coalesce(before, F.lit(0)).alias("start"))  # one row for each file
     .write.parquet(f"{path}/shards"))


def read_packed(spark: SparkSession, path: str, fields: str = "ids array<bigint>",
                give: Callable[[np.ndarray], tuple] = lambda ids: (ids.tolist(),)) -> DataFrame:
    """The documents of a written corpus: doc_id, start, n_tokens and what ``give`` returns for their ids.

    ``start`` counts the ids of all documents before. The table of shards has
    one row for each task that wrote, and is broadcast.
    """
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {fields}"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"])
                stops, start = row["ends"], row["start"]
                rows = [(doc, start + a, b - a, *give(ids[a:b]))
                        for doc, a, b in zip(row["doc_ids"], [0, *stops], stops)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=[n.split()[0] for n in schema.split(", ")])

    return (blocks.select((F.col("start") + F.col("first")).alias("start"),
                          "n_ids", "width", "doc_ids", "ends", "packed")
            .mapInArrow(documents, schema))


def read_run(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """The ``count`` ids from position ``start`` on, as rows of ``start`` and ``ids``, one for each block.

    Positions count the ids of all documents from 0; those beyond the end give nothing. Blocks outside the run
    are not read, and only the run's own ids are unpacked.
    """
    stop, shards = start + count, spark.read.parquet(f"{path}/shards")
    first, last = shards.agg(*[F.max(F.when(F.col("start") <= place, F.col("shard"))) for place in (start, stop)]).first()
    at = F.col("start") + F.col("first")
    blocks = (spark.read.parquet(f"{path}/blocks").where(F.col("shard").between(first, last))
              .join(F.broadcast(shards), "shard")
              .select("packed", "width", at.alias("at"), F.greatest(at, F.lit(start)).alias("start"),
                      F.least(at + F.col("n_ids"), F.lit(stop)).alias("stop"))
              .where("start < stop"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = unpack(r["packed"], r["width"], r["start"] - r["at"], r["stop"] - r["start"])
                yield pa.RecordBatch.from_pydict({"start": [r["start"]], "ids": [ids.astype(np.int64)]})

    return blocks.mapInArrow(runs, "start bigint, ids array<bigint>")


def checksum(ids: np.ndarray) -> tuple[int]:
    """The CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
