"""Exact top-k search of texts by weighted words.

Blocks of documents are indexed by the impact of each searched word on each
document's score. A range-maximum table over every posting list bounds the score that any
document of an interval can reach. Intervals are opened best first and split at their
document of greatest impact, until no interval can hold a better document than those
found. Every task keeps only its best documents for each search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

#: ASCII letters in lower case and digits stay; other ASCII characters separate words. All else is part of a word.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Scores are whole numbers: word weights in thousandths, word frequencies in millionths.
SCALE = 1_000_000_000
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return (text or b"").translate(FOLD).split()


def word_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of words that occur in ``holding`` of the documents: rare words count more."""
    return np.floor(1000 * np.log((2.0 * documents + 2) / (2.0 * holding + 1))).astype(np.int64)


@dataclass
class Found:
    """The best documents of one search so far, best first."""
    k: int
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def nothing(cls, k: int) -> Found:
        return cls(k, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def least(self) -> int:
        """The score that a further document must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


class ImpactIndex:
    """Posting lists of one block of documents, with a range-maximum table over each.

    All lists lie in one array, ordered by word and document. ``tops[j][i]`` is the place of the
    greatest impact among the 2^j postings from ``i`` on.
    """

    def __init__(self, ids: np.ndarray, owners: np.ndarray, words: np.ndarray, impacts: np.ndarray):
        self.ids, self.n = ids, len(ids)
        keys = words.astype(np.int64) * self.n + owners
        order = np.argsort(keys, kind="stable")
        self.keys, self.impacts, self.owners = keys[order], impacts[order], owners[order]
        longest = int(np.bincount(words).max()) if len(words) else 0
        self.tops = [np.arange(len(keys), dtype=np.int32)]
        for step in range(max(longest.bit_length() - 1, 0)):
            last = self.tops[-1]
            a, b = last[:-(1 << step)], last[1 << step:]
            self.tops.append(np.where(self.impacts[a] >= self.impacts[b], a, b))

    def ranges(self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word (row) and interval of documents (column), its postings there."""
        base = words[:, None] * self.n
        return np.searchsorted(self.keys, base + starts), np.searchsorted(self.keys, base + stops)

    def bounds(self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the sum of its words' greatest impacts, and the document of the greatest one."""
        first, last = self.ranges(words, starts, stops)
        level = np.frexp(last - first)[1] - 1
        best, at = np.zeros(first.shape, np.int64), np.zeros(first.shape, np.int64)
        for j in np.unique(level[level >= 0]):
            mine = level == j
            a, b = self.tops[j][first[mine]], self.tops[j][last[mine] - (1 << int(j))]
            top = np.where(self.impacts[a] >= self.impacts[b], a, b)
            best[mine], at[mine] = self.impacts[top], top
        strongest = at[best.argmax(axis=0), np.arange(len(starts))]
        return best.sum(axis=0), self.owners[strongest]

    def scores(self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some separate intervals that hold a word, and their scores."""
        first, last = (r.ravel() for r in self.ranges(words, starts, stops))
        sizes = last - first
        ends = np.cumsum(sizes)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
        docs, place = np.unique(self.owners[postings], return_inverse=True)
        return docs, np.bincount(place, self.impacts[postings], len(docs)).astype(np.int64)

    def search(self, words: np.ndarray, found: Found, leaf: int = 256, at_once: int = 16) -> None:
        """Add the best documents of this block to ``found``.

        ``at_once`` intervals are taken at a time, those with the highest bounds. Intervals of at most ``leaf``
        documents are scored outright.
        """
        if not len(self.keys):
            return
        starts, stops = np.array([0]), np.array([self.n])
        bounds, splits = self.bounds(words, starts, stops)
        while True:
            open_ = bounds >= found.least()
            starts, stops, bounds, splits = starts[open_], stops[open_], bounds[open_], splits[open_]
            if not len(starts):
                return
            order = np.argsort(-bounds, kind="stable")
            now, later = order[:at_once], order[at_once:]
            small = stops[now] - starts[now] <= leaf
            at, done = now[~small], now[small]
            docs, scores = self.scores(words, np.concatenate([starts[done], splits[at]]),
                                       np.concatenate([stops[done], splits[at] + 1]))
            found.add(scores, self.ids[docs])
            new_starts = np.concatenate([starts[at], splits[at] + 1])
            new_stops = np.concatenate([splits[at], stops[at]])
            new_bounds, new_splits = self.bounds(words, new_starts, new_stops)
            starts, stops = np.concatenate([starts[later], new_starts]), np.concatenate([stops[later], new_stops])
            bounds, splits = np.concatenate([bounds[later], new_bounds]), np.concatenate([splits[later], new_splits])


def _passes(items: DataFrame, item_id: str, text: str, most_words: int) -> Iterator[list[tuple]]:
    """The searches as (id, distinct words), in groups that hold about ``most_words`` words."""
    group, size = [], 0
    for row in items.select(F.col(item_id), F.col(text)).toLocalIterator():
        words = set(words_of(row[1].encode() if row[1] else None))
        if words:
            group.append((row[0], words))
            size += len(words)
        if size >= most_words:
            yield group
            group, size = [], 0
    if group:
        yield group


def search_texts(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", item_text: str = "text", most_words: int = 500_000,
                 block_postings: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document's score sums, over the distinct words of the item, the word's weight times its frequency in the
    document, damped and set against the document's length. Equal scores are ranked by ascending document id, null
    last. Rows without a common word are not ranked, and neither are texts without any. Rows with repeated ids are
    ranked one by one.

    The items are taken to the tasks in passes of about ``most_words`` words, and each pass reads all documents.
    A task's index holds about ``block_postings`` postings at a time.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "text-search")
    id_type = items.schema[item_id].dataType.simpleString()
    ranked = spark.createDataFrame([], f"{item_id} {id_type}, rank int, {id_col} bigint, score bigint")
    for number, group in enumerate(_passes(items, item_id, item_text, most_words)):
        best = _search_pass(spark, docs.select(F.col(id_col).cast("bigint"), F.col(text)), [w for _, w in group], k,
                            block_postings, f"{folder}/{number}")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"item int, {item_id} {id_type}")
        ranked = ranked.unionByName(best.join(names, "item").select(item_id, "rank", F.col("id").alias(id_col), "score"))
    return ranked


def _search_pass(spark: SparkSession, docs: DataFrame, searches: list[set[bytes]], k: int, block_postings: int,
                 folder: str) -> DataFrame:
    numbers = {w: i for i, w in enumerate(sorted(set().union(*searches)))}
    shared = spark.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, words, times = [], [0], [], []
            for raw in batch.column(1).cast(pa.large_binary()).to_pylist():
                own = words_of(raw)
                found = Counter(map(known.get, own))
                found.pop(None, None)
                sizes.append(len(own))
                words += found.keys()
                times += found.values()
                ends.append(len(words))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(words, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                names=["id", "n_words", "words", "times"])

    docs.mapInArrow(count, "id bigint, n_words bigint, words array<int>, times array<int>").write.parquet(folder)
    counted = spark.read.parquet(folder).where("n_words > 0")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holding[word] = n
    words = [np.array(sorted(numbers[w] for w in s), np.int64) for s in searches]
    plan = spark.sparkContext.broadcast((words, word_weights(documents, holding)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = plan.value
        best = [Found.nothing(k) for _ in wanted]

        def search(block: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(block).combine_chunks()
            listed = table["words"].chunk(0)
            owners = np.repeat(np.arange(len(table)), np.diff(listed.offsets.to_numpy()))
            found, times = listed.flatten().to_numpy(), table["times"].chunk(0).flatten().to_numpy().astype(np.int64)
            length = 50 + 50 * table["n_words"].to_numpy() * documents // total
            impacts = weights[found] * (SCALE * times // (1000 * times + 20 * length[owners]))
            index = ImpactIndex(table["id"].fill_null(NO_ID).to_numpy(), owners, found, impacts)
            for words, own in zip(wanted, best):
                index.search(words, own)

        block, size = [], 0
        for batch in batches:
            if len(batch):
                block.append(batch)
                size += len(batch["words"].flatten())
            if size >= block_postings:
                search(block)
                block, size = [], 0
        if block:
            search(block)
        for item, own in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own.ids), item, np.int32)), pa.array(own.ids, mask=own.ids == NO_ID),
                 pa.array(own.scores)], names=["item", "id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (counted.mapInArrow(rank, "item int, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
