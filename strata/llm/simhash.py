"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Fingerprints are compared through an embedding: each is cut into two-bit
segments, and the counts of set bits per segment are its coordinates. The
Manhattan distance of two such points is never more than the number of bits in
which the fingerprints differ. A grid join therefore finds every pair within the
limit, and the exact bit distance then decides.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import text_column
from strata.llm.components import connected_components
from strata.operators.lineage import reliable_checkpoint

BITS = 64
SEGMENT = 2
#: The lower bit of each two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, words_per_shingle: int, seed: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A bit is set if it is set in more than half of the XXH64 values of the
    text's word shingles, repeats included. Only A to Z are lower-cased, and
    words are separated by ASCII white space. A text with fewer words than a
    shingle is one shingle; a null or blank text has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed)
                       for s in zip(*(words[i:] for i in range(n)))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", words_per_shingle: int = 3, seed: int = 42) -> Column:
    def start():
        return lambda texts: [[fingerprint(t, words_per_shingle, seed) for t in texts]]
    return text_column(F.col(text), "value long", start)["value"]


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``value``) that differ in at most ``max_bits`` bits.

    The coordinates are split into enough groups that two close fingerprints
    are at Manhattan distance 0 or 1 within at least one. For each group, a
    fingerprint looks in its own grid cell; if its count of set bits there is
    even, it also looks in the adjoining cells. Points one step apart have counts
    of different parity, so each such pair is tried from one side only.
    """
    groups = max(2, max_bits // 2 + 1)
    segments = BITS // SEGMENT
    bounds = [segments * g // groups for g in range(groups + 1)]

    def keys(g: int) -> tuple[Column, Column]:
        """The cell of a group of segments, two bits for each count, and the cells one step away."""
        low, width = bounds[g] * SEGMENT, (bounds[g + 1] - bounds[g]) * SEGMENT
        part = F.shiftrightunsigned(F.col("value"), low).bitwiseAND(F.lit((1 << width) - 1))
        cell = part - F.shiftrightunsigned(part, 1).bitwiseAND(F.lit(LOW_BITS))
        bits = F.bit_count(part)
        moves = []
        for i in range(0, width, SEGMENT):
            count = F.shiftrightunsigned(cell, i).bitwiseAND(F.lit(3))
            moves.append(F.when(count < SEGMENT, cell + F.lit(1 << i)))
            moves.append(F.when(count > 0, cell - F.lit(1 << i)))
        near = F.when(bits % 2 == 0, F.array_compact(F.array(*moves))).otherwise(F.array().cast("array<bigint>"))
        return cell, near

    def place(g: int, cell: Column) -> Column:
        return F.struct(F.lit(g).alias("part"), cell.alias("cell"))

    own, looks = [], []
    for g in range(groups):
        cell, near = keys(g)
        own.append(place(g, cell))
        looks.append(F.transform(near, partial(place, g)))
    at = prints.select("value", F.explode(F.array(*own)).alias("k"))
    around = prints.select("value", F.explode(F.concat(*looks)).alias("k"))
    held = at.select("k.part", "k.cell", F.col("value").alias("b"))
    probes = (at.select("k.part", "k.cell", F.col("value").alias("a"), F.lit(True).alias("same"))
              .unionByName(around.select("k.part", "k.cell", F.col("value").alias("a"), F.lit(False).alias("same"))))
    close = ((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             & (~F.col("same") | (F.col("a") < F.col("b"))))
    found = probes.join(held, ["part", "cell"]).where(close)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, max_bits: int = 3, words_per_shingle: int = 3, seed: int = 42,
                   id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the smallest id in its group.

    Groups are the connected sets of documents whose fingerprints differ in at
    most ``max_bits`` bits. Equal fingerprints are joined to one row first, so
    thousands of copies cost no more than one. Blank and null texts share
    fingerprint zero and form a group like any other. Rows without an id are
    kept and have the group of their fingerprint, null if no member has an id.
    """
    rows = reliable_checkpoint(docs.select(F.col(id_col).alias("id"),
                                           fingerprint_column(text, words_per_shingle, seed).alias("value")))
    prints = reliable_checkpoint(rows.groupBy("value").agg(F.min("id").alias("first")))
    links = close_pairs(prints.select("value"), max_bits)
    parts = connected_components(links, "a", "b")
    members = prints.join(parts, prints["value"] == parts["node"]).select("value", "component", "first")
    linked = members.join(members.groupBy("component").agg(F.min("first").alias("smallest")), "component")
    firsts = (prints.join(linked.select("value", "smallest"), "value", "left")
              .select("value", F.coalesce("smallest", "first").alias("component_id")))
    return (rows.join(firsts, "value")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"))
