"""Packing documents into as few training sequences of a fixed length as possible.

Only the number of documents of each length matters for the plan, so a corpus of any
size is planned from one count for each length up to the sequence length. Sequences
that some best plan must contain are fixed first: a small set of documents is fixed
when it provably dominates every other set that its largest member could be packed
with. The rest, which is much smaller, is packed by best fit. The plan is then dealt to
the documents by their place among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.bpe import read_description
from strata.llm.byte_pieces import encoder
from strata.session import new_run_dir


@dataclass
class Group:
    """``copies`` sequences with the same contents: (length, number) in order of their place."""
    copies: int
    contents: list[tuple[int, int]]


def dominating_sets(counts: np.ndarray) -> list[Group]:
    """Remove the sequences that some best plan has from ``counts``, and return them.

    ``counts[n]`` is the number of pieces of length ``n``; the sequence length is the
    last index. For the largest piece x of a set, let y be the largest other piece that
    fits beside it. The set is fixed if no other choice can be better:

    * {x}, if nothing fits beside x;
    * {x, y}, if they fill the sequence, if no two pieces fit beside x, or if at most two do
      and no such pair is longer than y;
    * {x, y, z}, if at most two pieces fit beside x, y and z are the longest such pair, and every
      other pair can be exchanged for it piece by piece.

    Pieces of equal length are exchangeable, so a set is fixed as often as its pieces last.
    """
    size = len(counts) - 1
    fixed, changed = [], True

    def take(members: list[int]) -> None:
        need = Counter(members)
        copies = min(int(counts[n]) // k for n, k in need.items())
        for n, k in need.items():
            counts[n] -= copies * k
        fixed.append(Group(copies, sorted(need.items(), reverse=True)))

    while changed:
        changed = False
        for x in range(size, 0, -1):
            while counts[x]:
                found = _dominating_set(counts, x, size)
                if not found:
                    break
                take(found)
                changed = True
    return fixed


def _dominating_set(counts: np.ndarray, x: int, size: int) -> list[int] | None:
    """The set to fix for a piece of length ``x``, or None if none dominates all others."""
    room = size - x
    counts[x] -= 1
    try:
        present = np.flatnonzero(counts[:room + 1])
        if not len(present):
            return [x]
        y = int(present[-1])
        least = np.repeat(present[:3], np.minimum(counts[present[:3]], 3))[:3]
        if y == room or len(least) < 2 or least[0] + least[1] > room:
            return [x, y]
        if len(least) > 2 and least.sum() <= room:
            return None
        # The longest pair: for each first piece, the largest second one that still fits.
        below = np.zeros(room + 1, np.int64)
        below[present] = present
        below = np.maximum.accumulate(below)
        partner = below[room - present]
        alone = (partner == present) & (counts[present] < 2)
        partner[alone] = below[present[alone] - 1]
        sums = np.where(partner > 0, present + partner, 0)
        best = int(sums.max())
        if y >= best:
            return [x, y]
        at = np.flatnonzero(sums == best)[-1]
        a, b = sorted((int(present[at]), int(partner[at])), reverse=True)
        larger = present[present > b]
        two = np.repeat(larger[:2], np.minimum(counts[larger[:2]], 2))[:2]
        if a == y and (len(two) < 2 or two.sum() > room):
            return [x, a, b]
        return None
    finally:
        counts[x] += 1


def best_fit(counts: np.ndarray) -> list[Group]:
    """Pack all pieces, longest first, each into the fullest sequence that has room for it.

    Sequences with equal contents are filled together, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    size = len(counts) - 1
    open_groups: dict[int, list[Group]] = {0: []}
    for n in range(size, 0, -1):
        left = int(counts[n])
        for room in sorted(r for r in open_groups if r >= n):
            groups = open_groups.pop(room)
            while groups and left:
                left = _fill(open_groups, groups.pop(), room, n, left)
            if groups:
                open_groups.setdefault(room, []).extend(groups)
        if left:
            whole = Group(-(-left // (size // n)), [])
            _fill(open_groups, whole, size, n, left)
    return [g for groups in open_groups.values() for g in groups]


def _fill(open_groups: dict[int, list[Group]], group: Group, room: int, n: int, left: int) -> int:
    """Put up to ``left`` pieces of length ``n`` into the sequences of a group; return how many are left over."""
    each = room // n
    full = min(group.copies, left // each)
    rest = left - full * each if full < group.copies else 0

    def put(copies: int, pieces: int) -> None:
        if copies:
            contents = [*group.contents, (n, pieces)] if pieces else group.contents
            open_groups.setdefault(room - n * pieces, []).append(Group(copies, contents))

    put(full, each)
    put(1 if rest else 0, rest)
    put(group.copies - full - (1 if rest else 0), 0)
    return left - full * each - rest


@dataclass(frozen=True)
class Plan:
    """Places for the pieces of a corpus, numbered by ascending length.

    From ``first[i]`` on, pieces go to the sequences from ``sequence[i]`` on, ``each[i]`` of
    them to every one, the first at ``offset[i]``.
    """
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, number: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of numbered pieces, and their places there."""
        at = np.searchsorted(self.first, number, "right") - 1
        sequence, inside = np.divmod(number - self.first[at], self.each[at])
        return self.sequence[at] + sequence, self.offset[at] + inside * length


def plan_sequences(counts: np.ndarray) -> Plan:
    """Plan sequences for ``counts[n]`` pieces of each length ``n``; their length is the last index."""
    left = counts.astype(np.int64)
    groups = dominating_sets(left) + best_fit(left)
    next_piece = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    rows, sequence = [], 0
    for group in groups:
        offset = 0
        for n, each in group.contents:
            rows.append((int(next_piece[n]), sequence, each, offset))
            next_piece[n] += each * group.copies
            offset += each * n
        sequence += group.copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*np.ascontiguousarray(table.T), sequence)


def checksum(ids: np.ndarray) -> tuple[int]:
    """The CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.tobytes()),)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text: str = "text", fields: str = "ids binary",
                   give: Callable[[np.ndarray], tuple] = lambda ids: (ids.tobytes(),)) -> DataFrame:
    """One row per piece: its document, number, start and length, its sequence and its offset there.

    A document is its token ids and ``end_id``; a null text is empty. Only documents longer
    than ``size`` are cut, into pieces of that length, of which the first takes what is left over.
    By default ``ids`` holds the ids of a piece as little-endian unsigned 32-bit integers;
    ``give`` may return other ``fields`` for them. Rows with a null or repeated id are documents
    of their own. Sequences are numbered from 0 and have no gaps inside.

    The pieces are written before they are sorted by length, so that no text is encoded twice. What reaches the driver is one
    count for each length and one for each written part.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packed-sequences")
    shared = spark.sparkContext.broadcast(read_description(tokenizer_path))
    schema = T._parse_datatype_string(f"id bigint, piece int, start bigint, length int, {fields}")
    arrow = to_arrow_type(schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
                ids = np.append(codec.encode(raw), np.uint32(end_id)).astype("<u4", copy=False)
                stops = [*range(len(ids) % size or size, len(ids), size), len(ids)]
                rows += [(doc_id, piece, start, stop - start, *give(ids[start:stop]))
                         for piece, (start, stop) in enumerate(zip([0, *stops], stops))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)]
                                             if rows else [pa.array([], f.type) for f in arrow], schema=pa.schema(arrow))

    docs.select(F.col(id_col).cast("bigint"), F.col(text)).mapInArrow(pieces, schema).write.parquet(f"{folder}/pieces")
    (spark.read.parquet(f"{folder}/pieces")
     .repartitionByRange("length", "id", "piece").sortWithinPartitions("length", "id", "piece", "start")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    written = spark.read.parquet(f"{folder}/sorted")
    part = F.shiftright("place", 33)
    parts = written.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").toArrow()
    counts = np.zeros(size + 1, np.int64)
    for length, n in written.groupBy("length").count().collect():
        counts[length] = n
    sizes = parts["n"].to_numpy()
    plan = spark.sparkContext.broadcast(
        (plan_sequences(counts), parts["part"].to_numpy(), np.cumsum(sizes) - sizes))

    def placed(places: pa.Array, lengths: pa.Array) -> pa.Array:
        own, names, before = plan.value
        place = places.to_numpy()
        number = before[np.searchsorted(names, place >> 33)] + (place & (1 << 33) - 1)
        sequence, offset = own.place(number, lengths.to_numpy().astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    found = F.arrow_udf(placed, "sequence_id bigint, offset bigint")("place", "length")
    return (written.withColumn("_at", found)
            .select(F.col("id").alias(id_col), "piece", "start", F.col("length").cast("bigint").alias("length"),
                    *schema.names[4:], "_at.sequence_id", "_at.offset"))
