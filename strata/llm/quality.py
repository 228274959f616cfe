"""A text quality classifier: logistic regression over hashed word n-grams.

The weights are learned one labelled text at a time with follow-the-regularised-
leader updates, which keep the weights of uninformative n-grams at exactly zero.
A score is the sparse dot product of a text's n-grams with the weights.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import WordCache, text_column

#: Runs of letters and digits, and runs of anything else between white space.
PIECES = regex.compile(r"[^\W_]+|[\W_]+")


@dataclass(frozen=True)
class QualityModel:
    """``weights`` by n-gram hash, and the ``bias``."""
    weights: np.ndarray
    bias: float


def _piece_hashes(words: list[bytes]) -> list[bytes]:
    return [np.array([zlib.crc32(p.encode()) for p in PIECES.findall(w.decode().lower())], "<u4").tobytes()
            for w in words]


def ngrams(pieces: bytes, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single pieces and pairs of a text, with counts scaled to length one."""
    single = np.frombuffer(pieces, "<u4")
    pairs = (single[:-1] * np.uint32(0x9E3779B1)) ^ (single[1:] * np.uint32(0x85EBCA6B))
    found, counts = np.unique(np.concatenate([single, pairs ^ (pairs >> np.uint32(15))]) % dimensions,
                              return_counts=True)
    return found.astype("<u4"), (counts / max(np.sqrt((counts ** 2.0).sum()), 1.0)).astype("<f4")


def learn_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int, passes: int = 3,
                  alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1) -> QualityModel:
    """Follow-the-regularised-leader over the examples, in their order, ``passes`` times.

    Each example is its n-gram hashes, their values, and the label 0 or 1. The
    last slot is the bias, which is not regularised. Without examples all
    weights are zero, and every text scores 0.5.
    """
    z, n = np.zeros(dimensions + 1), np.zeros(dimensions + 1)
    first, second = np.full(dimensions + 1, l1), np.full(dimensions + 1, l2)
    first[-1] = second[-1] = 0.0

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - first[at], 0.0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + second[at])

    for _ in range(passes):
        for hashes, values, label in examples:
            at, x = np.append(hashes, dimensions), np.append(values, 1.0)
            w = weights(at)
            error = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += error - (np.sqrt(n[at] + error ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += error ** 2
    final = weights(slice(None))
    return QualityModel(final[:-1].astype("<f4"), float(final[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, dimensions: int = 1 << 18,
                  id_col: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from at most ``max_texts`` labelled texts, chosen by a hash of their ids.

    The n-grams are hashed where the texts are; only they travel to the driver,
    whose share is bounded by ``max_texts``. Null ids and labels are left out.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_texts))

    def start():
        cache = WordCache(_piece_hashes)

        def work(texts):
            found = [ngrams(p, dimensions) for p in cache.joined(texts)]
            return [[h.tobytes() for h, _ in found], [v.tobytes() for _, v in found]]
        return work

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id")  # max_texts rows of two numbers
            .select("id", "label", text_column(F.col("text"), "hashes binary, weights binary", start).alias("x"))
            .select("id", "label", "x.*").collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r.id).encode()), r.id, r.label, r.hashes))
    return learn_weights([(np.frombuffer(r.hashes, "<u4"), np.frombuffer(r.weights, "<f4"), r.label)
                          for r in rows], dimensions)


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability of label 1 for each text; a null or blank text scores by the bias alone.

    The weights are broadcast; their size is fixed by the number of hash slots.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own, cache = shared.value, WordCache(_piece_hashes)

        def work(texts):
            sums = []
            for pieces in cache.joined(texts):
                hashes, values = ngrams(pieces, len(own.weights))
                sums.append(own.bias + float(own.weights[hashes] @ values))
            return [(1.0 / (1.0 + np.exp(-np.clip(np.array(sums, float), -35, 35)))).tolist()]
        return work

    return text_column(F.col(text), "score double", start)["score"]
