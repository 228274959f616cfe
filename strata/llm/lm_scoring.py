"""Cross-entropy difference: how much more a text resembles chosen texts than the corpus.

Two bigram models share one vocabulary, which is every word of the corpus: one model counts the
chosen texts, the other all texts. A text's score is its loss per token under the target model minus
that under the corpus model; lower is closer to the target. A text's own words are left out of the
counts that it is scored by.

The counts grow with the corpus, so no task and no broadcast holds them all. Texts are read in
parts of bounded size. Each part asks for the counts of its distinct words and word pairs, in one
request to every shard, which holds a range of hashes. A shard adds up what all parts have of a word or pair
and answers each part in the order in which it asked.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir

PARTS = "part bigint, ids array<bigint>, sizes array<int>, chosen array<boolean>, words binary, hashes binary"
COUNTS = "part bigint, shard int, everywhere binary, chosen binary, n_words bigint"
#: The border that stands before the first and after the last word of each text.
BORDER = b" "


def word_key(hashes: np.ndarray) -> np.ndarray:
    """Keys of single words are even."""
    return hashes & ~np.uint64(1)


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs are odd, and as evenly spread as the words' hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) | np.uint64(1)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers with equal bytes put side by side, so that small ones compress to almost nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unsqueeze(raw: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, len(raw) // width).T).view(kind).ravel()


def _read_parts(docs: DataFrame, most_words: int, path: str) -> DataFrame:
    """Write the texts as word numbers, in parts of about ``most_words`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0

        def fresh() -> tuple:
            """No texts yet; a word gets the next number when it is first looked up, and the border has 0."""
            known = defaultdict(None, {BORDER: 0})
            known.default_factory = known.__len__
            return [], [], [], array("I"), known

        ids, sizes, chosen, words, known = fresh()

        def closed() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), "<u8", len(known))
            numbers = np.array(words, "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | number]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([chosen], pa.list_(pa.bool_())),
                 pa.array([squeeze(numbers)], pa.binary()), pa.array([hashes.tobytes()], pa.binary())],
                names=["part", "ids", "sizes", "chosen", "words", "hashes"])

        for batch in batches:
            for doc_id, text, target in zip(*((value.as_py() for value in column) for column in batch.columns)):
                own = (text or "").lower().encode().split()
                ids.append(doc_id)
                sizes.append(len(own))
                chosen.append(target)
                words.extend(map(known.__getitem__, own))
                if len(words) >= most_words:
                    yield closed()
                    number += 1
                    ids, sizes, chosen, words, known = fresh()
        if ids:
            yield closed()

    docs.mapInArrow(run, PARTS).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Part:
    """The words of some texts, each text between two borders, and the keys that they need counts for."""

    def __init__(self, row: dict):
        numbers, sizes = unsqueeze(row["words"], "<u4"), np.array(row["sizes"], np.int64)
        hashes = np.frombuffer(row["hashes"], "<u8")
        self.sizes, self.chosen = sizes, np.array(row["chosen"], bool)
        self.text = np.repeat(np.arange(len(sizes)), sizes + 1)
        starts = np.cumsum(sizes + 1) - sizes - 1
        first, second = (np.zeros(len(self.text), np.int64) for _ in range(2))
        at = np.delete(np.arange(len(self.text)), starts)
        first[at] = numbers
        second[at - 1] = numbers
        self.keys, place = np.unique(np.concatenate([word_key(hashes), pair_key(hashes[first], hashes[second])]),
                                     return_inverse=True)
        self.first, self.second, self.pair = place[first], place[second], place[len(hashes):]

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often the texts chosen by a mask hold each key."""
        used = texts[self.text]
        return (np.bincount(self.second[used], minlength=len(self.keys))
                + np.bincount(self.pair[used], minlength=len(self.keys))).astype("<u4")

    def own(self, keys: np.ndarray) -> np.ndarray:
        """For each word or pair of a text, how often the text has the key."""
        _, place, n = np.unique(self.text * len(self.keys) + keys, return_inverse=True, return_counts=True)
        return n[place]

    def own_words(self, keys: np.ndarray) -> np.ndarray:
        """For each of these words, how often its text has it, borders included once."""
        spots, n = np.unique(self.text * len(self.keys) + self.second, return_counts=True)
        return n[np.searchsorted(spots, self.text * len(self.keys) + keys)]

    def losses(self, counts: np.ndarray, total: int, n_words: int, left_out: np.ndarray, weight: float) -> np.ndarray:
        """Each text's mean loss by a model with these counts, without the texts themselves where ``left_out``."""
        out = left_out[self.text]
        word = counts[self.second] - out * self.own_words(self.second)
        before = counts[self.first] - out * self.own_words(self.first)
        pair = counts[self.pair] - out * self.own(self.pair)
        words = total - out * (self.sizes + 1)[self.text]
        prior = (word + 1) / (words + n_words)
        loss = -np.log((pair + weight * prior) / (before + weight))
        return np.bincount(self.text, loss, len(self.sizes)) / (self.sizes + 1)


def _add_up(requests: pa.Table) -> pa.Table:
    """Answer all requests to one shard with the sums over all parts."""
    ends = np.cumsum([len(k.as_py()) // 8 for k in requests["keys"]])
    asked = np.empty(ends[-1], np.uint64)
    for keys, a, b in zip(requests["keys"], [0, *ends], ends):
        np.cumsum(unsqueeze(keys.as_py(), "<u8"), dtype=np.uint64, out=asked[a:b])
    keys, place = np.unique(asked, return_inverse=True)
    n_words, size = int((keys & np.uint64(1) == 0).sum()), len(keys)
    del asked, keys
    answers = []
    for column in ("everywhere", "chosen"):
        total = np.zeros(size, "<i8")
        for counts, a, b in zip(requests[column], [0, *ends], ends):
            total[place[a:b]] += unsqueeze(counts.as_py(), "<u4")  # a part asks for a key once
        answers.append([squeeze(total[place[a:b]]) for a, b in zip([0, *ends], ends)])
    return pa.table({"part": requests["part"], "shard": requests["shard"], "everywhere": pa.array(answers[0], pa.binary()),
                     "chosen": pa.array(answers[1], pa.binary()), "n_words": [n_words] + [0] * (len(requests) - 1)})


def loss_differences(docs: DataFrame, in_target: Column, id_col: str = "doc_id", text: str = "text",
                     weight: float = 50.0, part_words: int = 1_000_000) -> DataFrame:
    """One row per document: its id, ``n_tokens``, its loss per token in either model, and their ``difference``.

    Rows where ``in_target`` is true count for the target model; all rows count for the corpus model. Words
    are separated by ASCII white space and lower-cased. The end of a text is predicted like a word, so a null or blank text
    has a loss too, but its losses are given as null. A word that only this text has is as likely as any unseen
    word. ``weight`` says how many observations of a word the frequencies of single words are worth when the next
    word is predicted. Rows with repeated or null ids are texts of their own.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "loss-difference")
    parts = _read_parts(docs.select(F.col(id_col).cast("bigint"), F.col(text), F.coalesce(in_target, F.lit(False))),
                        part_words, f"{folder}/parts")
    tokens = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, n: a + n + 1)
    of_target = F.aggregate(F.arrays_zip("sizes", "chosen"), F.lit(0).cast("bigint"),
                            lambda a, t: a + F.when(t["chosen"], t["sizes"] + 1).otherwise(0))
    total, target_total = parts.agg(F.coalesce(F.sum(tokens), F.lit(0)), F.coalesce(F.sum(of_target), F.lit(0))).first()
    bits = max(int(total // (2 * part_words)).bit_length(), 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                part = Part(row)
                cuts = np.searchsorted(part.keys, borders)
                columns = [np.split(c, cuts) for c in (
                    part.keys, part.counts(np.ones(len(part.sizes), bool)), part.counts(part.chosen))]
                keys = [squeeze(np.diff(k, prepend=np.uint64(0))) for k in columns[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(1 << bits, row["part"])), pa.array(np.arange(1 << bits, dtype=np.int32)),
                     pa.array(keys, pa.binary()), *(pa.array([squeeze(n) for n in c], pa.binary()) for c in columns[1:])],
                    names=["part", "shard", "keys", "everywhere", "chosen"])

    (parts.mapInArrow(ask, "part bigint, shard int, keys binary, everywhere binary, chosen binary")
     .groupBy("shard").applyInArrow(_add_up, COUNTS).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    n_words = counts.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        part, answers = Part(row), answers.sort_by("shard")
        everywhere, chosen = (np.concatenate([unsqueeze(a, "<i8") for a in answers[c].to_pylist()])
                              for c in ("everywhere", "chosen"))
        target = part.losses(chosen, target_total, n_words, part.chosen, weight)
        background = part.losses(everywhere, total, n_words, np.ones(len(part.sizes), bool), weight)
        blank = part.sizes == 0
        return pa.table({id_col: pa.array(row["ids"], pa.int64()), "n_tokens": part.sizes,
                         "target_loss": pa.array(target, mask=blank), "background_loss": pa.array(background, mask=blank),
                         "difference": pa.array(target - background, mask=blank)})

    return parts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        score, f"{id_col} bigint, n_tokens bigint, target_loss double, background_loss double, difference double")
