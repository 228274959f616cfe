"""Questions that papers' titles answer: search by words, and papers entered twice.

Papers have (table_name, pubkey, title). A word is a run of letters and digits in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.operators.set_joins import similar_sets
from strata.sinks.tables import current_table, publish_tables

SEARCHES = ("graph stream learning", "Möbius kernel")


def title_words(title: Column) -> Column:
    """The words of a text in order, repeats included."""
    return F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def all_papers(article: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """(table_name, pubkey, title) of both tables."""
    return (article.select(F.lit("article").alias("table_name"), "pubkey", "title")
            .unionByName(inproceedings.select(F.lit("inproceedings").alias("table_name"), "pubkey", "title")))


# ---------------------------------------------------------------- search

def write_title_index(spark: SparkSession, papers: DataFrame, out_dir: str) -> None:
    """Index the papers' titles by word under ``out_dir``; papers without a word are left out.

    ``postings`` has one row per word and paper, sorted by word, so a search reads only the files
    and row groups of its words. ``totals`` holds the number of papers and their mean number of words.
    """
    words = title_words(F.col("title"))
    papers = reliable_checkpoint(papers.withColumn("words", words).where(F.size("words") > 0))
    postings = (papers.select("table_name", "pubkey", F.size("words").alias("length"), F.explode("words").alias("word"))
                .groupBy("word", "table_name", "pubkey", "length").agg(F.count(F.lit(1)).alias("times")))
    publish_tables(spark, out_dir, {
        "papers": papers.drop("words"),
        "postings": postings.repartitionByRange("word", "pubkey").sortWithinPartitions("word", "pubkey"),
        "totals": papers.agg(F.count(F.lit(1)).alias("papers"), F.avg(F.size("words")).alias("mean_length")),
    })


def search_titles(spark: SparkSession, index_dir: str, searches: Sequence[str] = SEARCHES, k: int = 20) -> DataFrame:
    """(search, rank, table_name, pubkey, title, score): the ``k`` papers that fit each search best.

    The score sums, over the search's distinct words, the word's rarity times its frequency in the
    title, which counts less in long titles. A paper needs only one of the words. Scores equal to nine
    decimals are ranked by table and key. Only the best papers of each search look up their titles.
    """
    asked = reliable_checkpoint(
        spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
        .select("search", F.explode(F.array_distinct(title_words(F.col("search")))).alias("word")))
    words = [r.word for r in asked.select("word").distinct().collect()]
    totals = current_table(spark, index_dir, "totals").first()
    postings = current_table(spark, index_dir, "postings").where(F.col("word").isin(words))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (totals.papers - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damping = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(totals.mean_length))
    scored = (postings.join(F.broadcast(asked.join(holding, "word")), "word")
              .groupBy("search", "table_name", "pubkey")
              .agg(F.sum(rarity * 2.2 * F.col("times") / (F.col("times") + damping)).alias("score")))
    best = Window.partitionBy("search").orderBy(F.round("score", 9).desc(), "table_name", "pubkey")
    top = scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (current_table(spark, index_dir, "papers").join(F.broadcast(top), ["table_name", "pubkey"])
            .select("search", "rank", "table_name", "pubkey", "title", "score"))


# ---------------------------------------------------------------- duplicates

def duplicate_papers(papers: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(pubkey1, pubkey2, similarity): papers with different keys whose titles have nearly the same words.

    Titles with the same set of words are compared as one, so a title that thousands of papers bear
    is compared once. Every pair of those papers is part of the answer. Of a key with two titles, the most similar
    one counts.
    """
    words = F.array_sort(F.array_distinct(title_words(F.col("title"))))
    titled = papers.select("pubkey", words.alias("items")).where(F.size("items") > 0).distinct()
    sets = reliable_checkpoint(titled.select("items").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    members = reliable_checkpoint(titled.join(sets, "items").select("set_id", "pubkey"))
    a, b = (members.select(F.col("set_id").alias(s), F.col("pubkey").alias(k)) for s, k in (("a", "p"), ("b", "q")))
    alike = a.join(b.withColumnRenamed("b", "a"), "a").where("p < q").select("p", "q", F.lit(1.0).alias("similarity"))
    near = (similar_sets(sets, min_similarity).join(a, "a").join(b, "b").where("p <> q")
            .select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"), "similarity"))
    return (alike.unionByName(near).groupBy(F.col("p").alias("pubkey1"), F.col("q").alias("pubkey2"))
            .agg(F.max("similarity").alias("similarity")))
