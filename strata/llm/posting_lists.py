"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are grouped around centroids. A vector near a boundary is stored in
several lists. To find the lists for a vector or a query, a graph over the
centroids is searched in memory; a query reads the lists whose centroids are
nearly as close as the nearest one, and compares its vector with theirs exactly.

One more coordinate gives all stored vectors the same length, which turns the
largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

POSTINGS = "list int, home boolean, vec_id bigint, vector array<float>"
QUERIES = "list int, block int, tile int, query_id bigint, floor double, query array<float>"
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or NaN components, and with one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class CentroidGraph:
    """Centroids, the neighbours of each in the graph, and where searches start."""
    centroids: np.ndarray
    links: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        """Link every centroid to its nearest ones, and to two fixed others that keep the graph connected."""
        n = len(centroids)
        near = []
        for at in range(0, n, 1024):
            gaps = _distances(centroids[at:at + 1024], centroids)
            near.append(np.argsort(gaps, axis=1, kind="stable")[:, 1:degree + 1])
        ring = np.arange(n)[:, None]
        links = np.concatenate([*near], axis=0)
        links = np.concatenate([links, (ring + 1) % n, (ring + n // 2) % n], axis=1)
        return cls(centroids, links, np.unique(np.linspace(0, n - 1, int(np.sqrt(n)) + 1).astype(int)))

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point the ``width`` nearest centroids found, nearest first, and their squared distances.

        All points of a batch take their steps together: each looks at the
        neighbours of the closest centroid that it has not yet left from.
        """
        n, rows = len(self.centroids), np.arange(len(points))[:, None]
        width = min(width, n)
        gaps = np.full((len(points), n), np.inf, "<f4")  # of the centroids seen so far
        gaps[:, self.starts] = _distances(points, self.centroids[self.starts])
        left = np.zeros((len(points), n), bool)
        norms = (self.centroids ** 2).sum(axis=1)
        own = (points ** 2).sum(axis=1)[:, None]
        going = np.arange(len(points))
        while len(going):
            seen = gaps[going]
            reach = np.partition(seen, width - 1, axis=1)[:, width - 1]
            open_ = np.where(left[going], np.inf, seen)
            at = open_.argmin(axis=1)
            best = open_[np.arange(len(going)), at]
            more = np.isfinite(best) & (best <= reach)
            going, at = going[more], at[more]
            if not len(going):
                break
            left[going, at] = True
            to = self.links[at]
            products = np.einsum("pkd,pd->pk", self.centroids[to], points[going])
            gaps[going[:, None], to] = np.maximum(own[going] + norms[to] - 2 * products, 0)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :width]
        return order, gaps[rows, order]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids of ``lists`` groups of about equal size.

    Between rounds, a group that is too large becomes more distant for everyone,
    and one that is too small becomes closer.
    """
    centroids = sample[np.random.default_rng(seed).choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists, "<f4")
    for _ in range(rounds):
        member = np.concatenate([(_distances(sample[at:at + 4096], centroids) + handicap).argmin(axis=1)
                                 for at in range(0, len(sample), 4096)])
        sizes = np.bincount(member, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, member, sample)
        filled = sizes > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled] / sizes[filled, None]
        spread = ((sample - centroids[member]) ** 2).sum(axis=1).mean()
        handicap += 0.1 * spread * np.clip(sizes / sizes.mean() - 1, -1, 1).astype("<f4")
    return centroids


@dataclass(frozen=True)
class PostingIndex:
    """Where the postings are stored, the graph that leads to the lists, and the sample it was fitted to.

    ``sample_lists`` has the nearest list of each sample vector.
    ``homes`` and ``sizes`` count, for each list, the vectors that have no
    closer list, and all its postings.
    """
    path: str
    graph: CentroidGraph
    sample: np.ndarray
    sample_lists: np.ndarray
    homes: np.ndarray
    sizes: np.ndarray


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", list_size: int = 500,
                sample_size: int = 40_000, copies: int = 4, boundary: float = 1.1) -> PostingIndex | None:
    """Store every usable vector in the lists of its nearest centroids; None if there is no such vector.

    Centroids come from at most ``sample_size`` vectors, chosen by a hash of
    their ids. A vector near a boundary is stored in all lists whose centroids are
    within ``boundary`` times its smallest distance, in ``copies`` at most. All vectors need the same number of components as most of the sample; others
    take no part.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("vector").toArrow()["vector"]
    if not len(sample):
        return None
    found = [np.array(v, "<f4") for v in sample.to_pylist()]
    sizes = np.bincount([len(v) for v in found])
    dimension = int(sizes.argmax())
    rows = rows.where(F.size("vector") == dimension)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    kept = np.stack([v for v in found if len(v) == dimension])
    points = _level(kept, longest)
    lists = int(np.clip(count // list_size, 1, max(1, len(points) // 20)))
    graph = CentroidGraph.build(balanced_centroids(points, lists))
    shared = spark.sparkContext.broadcast(graph)  # bounded by sample_size

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = _matrix(batch.column(1), dimension)
            place = _level(raw, longest)
            order, gaps = own.search(place, copies)
            further, column = np.nonzero(gaps[:, 1:] <= boundary ** 2 * gaps[:, :1])
            row = np.concatenate([np.arange(len(raw)), further])
            to = np.concatenate([order[:, 0], order[further, column + 1]])
            ids = batch.column(0).to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(to, pa.int32()), pa.array(np.arange(len(row)) < len(raw)), pa.array(ids),
                 batch.column(1).take(pa.array(row))], names=["list", "home", "vec_id", "vector"])

    path = f"{new_run_dir(spark, 'posting-lists')}/postings"
    rows.mapInArrow(assign, POSTINGS).write.parquet(path)
    homes, sizes = np.zeros(lists, int), np.zeros(lists, int)
    for r in spark.read.parquet(path).groupBy("list").agg(F.count_if("home"), F.count("*")).collect():
        homes[r[0]], sizes[r[0]] = r[1], r[2]
    return PostingIndex(path, graph, kept, graph.search(points, copies)[0][:, 0], homes, sizes)


def _level(points: np.ndarray, longest: float) -> np.ndarray:
    """The points with one more coordinate, which gives them all the length of the longest."""
    rest = np.sqrt(np.maximum(longest - (points.astype(float) ** 2).sum(axis=1), 0))
    return np.concatenate([points, rest[:, None]], axis=1).astype("<f4")


def choose_lists(index: PostingIndex, queries: np.ndarray, k: int, ratio: float,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's position and a list that it reads."""
    points = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype("<f4")
    order, gaps = index.graph.search(points, width)
    before = np.cumsum(index.homes[order], axis=1) - index.homes[order]
    wanted = (gaps <= ratio ** 2 * gaps[:, :1]) | (before <= k)
    if (index.homes[order].sum(axis=1) <= k).any():
        return tuple(np.indices((len(queries), len(index.homes))).reshape(2, -1))
    row, column = np.nonzero(wanted)
    return row, order[row, column]


def search(spark: SparkSession, index: PostingIndex | None, queries: DataFrame, k: int = 20,
           ratio: float = 1.12, width: int = 256, id_col: str = "vec_id", vector: str = "embedding",
           group_rows: int = 4000) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product for each query, its own id left out.

    Returns query_id, rank from 1, vec_id and score, computed in double
    precision; ties go to the smaller vec_id. A query reads the lists whose
    centroids are within ``ratio`` times the smallest distance, and further ones
    until they hold more than ``k`` different vectors. Queries with an unusable
    vector, or another number of components than the index, give no rows.

    A list with more than about ``group_rows`` postings is cut into blocks, and
    one with more queries into tiles, so that no task gets a crowded list whole.
    """
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dimension = index.sample.shape[1]
    asked = (queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector).cast("array<float>").alias("v"))
             .where(F.col("id").isNotNull() & usable(F.col("v")) & (F.size("v") == dimension)))
    trial = index.sample[:2000]
    expected = np.bincount(choose_lists(index, trial, k, ratio, width)[1], minlength=len(index.sizes))
    blocks = np.maximum(-(-index.sizes // group_rows), 1)
    tiles = np.maximum(np.ceil(expected / len(trial) * asked.count() / group_rows), 1).astype(int)
    shared = spark.sparkContext.broadcast((index, blocks, tiles))  # bounded by the index's sample

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n_blocks, n_tiles = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, raw = part.column(0).to_numpy(), _matrix(part.column(1), dimension)
                row, to = choose_lists(own, raw, k, ratio, width)
                floor = score_floor(own, raw, row, to, k)
                copy = np.repeat(np.arange(len(row)), n_blocks[to])
                block = np.arange(len(copy)) - np.repeat(np.cumsum(n_blocks[to]) - n_blocks[to], n_blocks[to])
                row, to = row[copy], to[copy]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(block, pa.int32()), pa.array(scattered(ids[row]) % n_tiles[to], pa.int32()),
                     pa.array(ids[row]), pa.array(floor[row]),
                     part.column(1).take(pa.array(row))],
                    names=[n.split()[0] for n in QUERIES.split(", ")])

    def compare(postings: pa.Table, reading: pa.Table) -> pa.Table:
        found = best_pairs(*(_columns(t, names, dimension) for t, names in (
            (reading, ("query_id", "query")), (postings, ("vec_id", "vector")))), reading["floor"].to_numpy(), k)
        return pa.table([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    cuts = spark.createDataFrame([(i, int(b), int(t)) for i, (b, t) in enumerate(zip(blocks, tiles))],
                                 "list int, blocks int, tiles int")
    stored = (spark.read.parquet(index.path).join(F.broadcast(cuts), "list")  # one row for each list
              .select("list", F.pmod("vec_id", "blocks").cast("int").alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "vec_id", "vector"))
    key = ["list", "block", "tile"]
    found = (stored.groupBy(*key).cogroup(asked.mapInArrow(choose, QUERIES).groupBy(*key))
             .applyInArrow(compare, FOUND).dropDuplicates(["query_id", "vec_id"]))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scattered(ids: np.ndarray) -> np.ndarray:
    """Positive numbers that share no divisor pattern with the ids."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)).astype(np.int64)


def _columns(table: pa.Table, names: tuple[str, str], dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in double precision."""
    vectors = table[names[1]].combine_chunks()
    return table[names[0]].to_numpy(), _matrix(vectors, dimension).astype(float)


def score_floor(index: PostingIndex, queries: np.ndarray, row: np.ndarray, to: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` vectors in the lists read by each query reach.

    It comes from the sample vectors that are stored in these lists. One more
    than ``k`` is counted, since the query itself may be among them.
    """
    if len(index.sample) <= k:
        return np.full(len(queries), -np.inf)
    reads = np.zeros((len(queries), len(index.sizes)), bool)
    reads[row, to] = True
    scores = np.where(reads[:, index.sample_lists], queries @ index.sample.T, -np.inf)
    return np.partition(scores, -k - 1, axis=1)[:, -k - 1] - 1e-4 * (queries.astype(float) ** 2).sum(axis=1)


def best_pairs(queries: tuple[np.ndarray, np.ndarray], stored: tuple[np.ndarray, np.ndarray], floor: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best stored vectors that reach its floor, as three columns.

    Matrix products round equal vectors differently by position. They only
    select, with some slack; the scores are then summed in one fixed order, so
    that equal vectors tie.
    """
    (query_ids, asked), (ids, vectors) = queries, stored
    if not len(ids) or not len(query_ids):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    rough = asked @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    most = min(k, len(ids))
    least = np.maximum(np.partition(rough, -most, axis=1)[:, -most], floor)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    row, column = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
    scores = (asked[row] * vectors[column]).sum(axis=1)
    order = np.lexsort((ids[column], -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[kept]], ids[column[kept]], scores[kept]
