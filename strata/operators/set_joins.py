"""Joins between sets: similar ones, and ones that hold all of another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint


def _subsets(size: int, ratio: float) -> int:
    """How many subsets a set of ``size`` items can have in common with a similar set."""
    return sum(math.comb(size, gone) for gone in range(size) if gone <= (size - gone) * ratio + 1e-9)


def similar_sets(sets: DataFrame, min_similarity: float, set_id: str = "set_id", items: str = "items",
                 most_subsets: int = 1000) -> DataFrame:
    """(a, b, similarity): all pairs of sets that share enough of their items, each pair once.

    The similarity of two sets is the number of common items divided by the number of items in either.
    ``items`` is an array without repeats, and the sets are distinct.

    Similar sets become equal when each loses the few items that the other lacks. Sets with at most
    ``most_subsets`` ways to lose so few are found by what is left of them, however frequent their items
    are. Pairs with a longer set are found by their rarest items.
    """
    ratio = (1 - min_similarity) / min_similarity
    short = next(n for n in range(100) if n == 99 or _subsets(n + 1, ratio) > most_subsets)
    sets = sets.select(F.col(set_id).alias("id"), F.col(items).alias("items"), F.size(items).alias("size"))
    pairs = _pairs_by_subset(sets.where(F.col("size") <= short), ratio, short)
    a, b = (sets.select(F.col("id").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab")
    common = F.size(F.array_intersect("a_items", "b_items"))
    near = (pairs.join(a, "a").join(b, "b")
            .select("a", "b", (common / (F.size("a_items") + F.size("b_items") - common)).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))
    return near.unionByName(_pairs_by_rare_items(sets, min_similarity, short))


def _pairs_by_subset(sets: DataFrame, ratio: float, longest: int) -> DataFrame:
    """(a, b): pairs of sets that are equal once at most ``ratio`` times the common items are gone from both.

    What is left is known by its size and 64 bits, so pairs are still to be compared. ``a`` is not the smaller set.
    """
    left = sets.select("id", "size", F.transform("items", lambda x: F.xxhash64(x)).alias("bits"), F.lit(-1).alias("last"),
                       F.aggregate("items", F.lit(0).cast("bigint"), lambda s, x: s.bitwiseXOR(F.xxhash64(x))).alias("key"))
    rest = None
    for gone in range(longest):
        if gone > (longest - gone) * ratio + 1e-9:
            break
        if gone:
            left = (left.where(F.col("last") < F.col("size") - 1)
                    .select("id", "size", "bits", "key", F.explode(F.sequence(F.col("last") + 1, F.col("size") - 1)).alias("last"))
                    .withColumn("key", F.col("key").bitwiseXOR(F.get("bits", F.col("last")))))
        kept = F.col("size") - gone
        level = left.where((kept > 0) & (gone <= kept * ratio + 1e-9)).select("id", "key", kept.alias("kept"), F.lit(gone).alias("gone"))
        rest = level if rest is None else rest.unionByName(level)
    others = F.floor(F.col("kept") * ratio + 1e-9).cast("int") - F.col("gone")
    fewest = F.greatest("gone", F.lit(1))
    b = rest.where(others >= fewest).select(F.col("id").alias("b"), "key", "kept", F.col("gone").alias("b_gone"),
                                            F.explode(F.sequence(fewest, others)).alias("gone"))
    return (rest.withColumnRenamed("id", "a").join(b, ["key", "kept", "gone"])
            .where("gone > b_gone OR a > b").select("a", "b").distinct())


def _pairs_by_rare_items(sets: DataFrame, min_similarity: float, short: int) -> DataFrame:
    """(a, b, similarity): similar pairs of which ``a``, the larger one, has more than ``short`` items.

    Items are put in one order, rarest first. Two sets can only be similar enough if they share an item
    among their first few, and have nearly the same size. So each set is looked up by its first
    items and by the sizes it can be similar to, and a frequent word brings together only the few sets
    that consist of frequent words alone. Most of these are told apart by 64 bits for each set, before
    their items are compared. A pair is taken at its first common item, so no pair arises twice.
    """
    single = (sets.where(F.col("size") >= (short + 1) * min_similarity - 1e-9)
              .select("id", F.explode("items").alias("item")))
    often = single.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64("item"), F.lit(64)).cast("int"))
    ranked = reliable_checkpoint(
        single.join(often, "item").groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("s"), F.bit_or(bit).alias("bits"))
        .select("id", F.col("s.item").alias("items"), F.size("s").alias("size"), "bits"))
    least = F.ceil(F.col("size") * F.lit(min_similarity) - F.lit(1e-9)).cast("int")
    first = F.slice("items", 1, F.col("size") - least + 1)

    def side(name: str, sizes, above: int = 0) -> DataFrame:
        return (ranked.where(F.col("size") > above).select("id", "items", "size", "bits", first.alias("first"), F.explode(sizes).alias("b_size"))
                .select(F.explode("first").alias("item"), "b_size",
                        F.struct("id", "items", "size", "bits", "first").alias(name)))

    # Each bit that only one set has stands for an item that only this set has.
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    allowed = (F.col("a.size") + F.col("b.size")) * F.lit((1 - min_similarity) / (1 + min_similarity)) + F.lit(1e-9)

    common = F.size(F.array_intersect("a.items", "b.items"))
    return (side("a", F.sequence(least, F.col("size")), short).join(side("b", F.array("size")), ["item", "b_size"])
            .where(apart <= allowed)
            .where((F.col("a.size") > F.col("b.size")) | (F.col("a.id") > F.col("b.id")))
            .where(F.get(F.array_intersect("a.first", "b.first"), F.lit(0)) == F.col("item"))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                    (common / (F.col("a.size") + F.col("b.size") - common)).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))


def containing_sets(members: DataFrame, owner: str, item: str) -> DataFrame:
    """(inner, outer): all ordered pairs of different owners such that ``outer`` has every item of ``inner``.

    Each owner is compared only with those who have its rarest item and at least as many items. Its
    other items are then counted among theirs. No owner's items are ever gathered in one row.
    """
    links = reliable_checkpoint(members.select(F.col(owner).alias("owner"), F.col(item).alias("item"))
                                .where("owner IS NOT NULL AND item IS NOT NULL").distinct())
    often = links.groupBy("item").agg(F.count(F.lit(1)).alias("often"))
    leads = (links.join(often, "item").groupBy("owner")
             .agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("often", "item")).alias("lead"))
             .select("owner", "size", F.col("lead.item").alias("lead")))
    sized = links.join(leads.select("owner", "size"), "owner")
    pairs = (leads.select(F.col("owner").alias("inner"), F.col("size").alias("need"), F.col("lead").alias("item"))
             .join(sized.select(F.col("owner").alias("outer"), F.col("size").alias("has"), "item"), "item")
             .where("inner <> outer AND has >= need"))
    rest = links.join(leads.select("owner", F.col("lead").alias("item")), ["owner", "item"], "left_anti")
    shared = (pairs.where("need > 1").join(rest.select(F.col("owner").alias("inner"), F.col("item").alias("other")), "inner")
              .join(links.select(F.col("owner").alias("outer"), F.col("item").alias("other")), ["outer", "other"])
              .groupBy("inner", "outer").agg(F.count(F.lit(1)).alias("n"), F.first("need").alias("need"))
              .where("n = need - 1"))
    return pairs.where("need = 1").select("inner", "outer").unionByName(shared.select("inner", "outer"))
