"""Quality rules for documents, among them the removal of lines that a host repeats.

Navigation, notices and other fixed text recur as whole lines in many
documents of a host. Lines are compared by the hash of their normalised text.
A line above the limits is removed everywhere, and a document that has lost most
of its words is rejected.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: Words in a window that counts as repeated text.
WINDOW = 8


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty list for a null or blank one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight words that occurs at least twice in the text."""
    def joined(hashes: Column, n: int) -> Column:
        """Hashes of stretches twice as long, from those of stretches of ``n`` words."""
        return F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - n),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + n)))

    windows = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda one: bound(
        joined(one, 1), lambda two: bound(joined(two, 2), lambda four: joined(four, 4))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.when(i == 0, WINDOW).otherwise(
            F.least(F.lit(WINDOW), p - F.get(places, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"])
                        | (w["h"] == F.get(ordered, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(bound(ordered, places), covered))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(bound(windows, counted))


def text_measures(text: Column) -> Column:
    """A struct of word and character counts of a whole text; all zero for a null one."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(NOT_SPACE))
    return bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(whole, NOT_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words")))


def line_hashes(text: Column) -> Column:
    """For each line of a text, the hash of its lower-case form without digits and outer white space.

    Lines without a word have null.
    """
    plain = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", ""), "\n")
    return F.transform(plain, lambda x: bound(F.btrim(x, F.lit(BLANKS)), lambda t: F.when(t != "", F.xxhash64(t))))


def frequent_lines(docs: DataFrame, min_documents: int = 10, share: float = 0.1,
                   host: str = "source", text: str = "text") -> DataFrame:
    """For each host, the hashes of lines that are in too many of its documents.

    A line is above the limits if it is in at least ``min_documents`` documents
    and in more than ``share`` of the host's documents. Documents with the same text
    count once; any others count each, however many lines they share. A host has at most
    mean lines per document / ``share`` such lines. A null host is the host ''.
    """
    whole = F.lit(None).cast("bigint")  # stands for the document itself, to count the host's documents
    seen = reliable_checkpoint(
        docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.xxhash64(text).alias("document"),
                    F.array_distinct(F.array_compact(line_hashes(F.col(text)))).alias("lines"))
        .where(F.size("lines") > 0).distinct()
        .select("host", F.explode(F.concat("lines", F.array(whole))).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents))
    totals = seen.where("line IS NULL").select("host", F.col("n").alias("documents"))
    return (seen.where("line IS NOT NULL").join(totals, "host").where(F.col("n") > share * F.col("documents"))
            .groupBy("host").agg(F.sort_array(F.collect_set("line")).alias("frequent")))


def apply_line_rules(docs: DataFrame, host: str = "source", text: str = "text", min_left: float = 0.3,
                     min_words: int = 20, max_repeated: int = 30, **limits) -> DataFrame:
    """All rows and columns of ``docs`` with the columns ``rules`` and ``clean_text``.

    ``rules`` holds the measures of the whole text; ``base_failed``, true below
    ``min_words`` words or above ``max_repeated`` percent of repeated words;
    ``removed_words``, the words in lines that the host repeats too often; and
    ``kept``, false if the base rules failed or less than the share ``min_left`` of
    the words remains. ``clean_text`` is the text without the removed lines, null for a null
    text. Columns of ``docs`` with these two names are replaced. The frequent lines are
    written to the run's folder first, so that Spark knows their size when it
    plans the join.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'frequent-lines')}/lines"
    frequent_lines(docs, host=host, text=text, **limits).write.parquet(path)
    found = spark.read.parquet(path).select(F.col("host").alias("_host"), F.col("frequent").alias("_frequent"))
    columns = [c for c in docs.columns if c not in ("rules", "clean_text")]
    joined = docs.join(found, F.coalesce(docs[host].cast("string"), F.lit("")) == found["_host"], "left")

    body, frequent = F.col(text), F.coalesce("_frequent", F.array().cast("array<bigint>"))

    def lines(removed: bool) -> Column:
        """The lines that the host repeats too often, or the others."""
        return bound(line_hashes(body), lambda hashes: F.filter(F.split(body, "\n"), lambda _, i: F.coalesce(
            F.array_contains(frequent, F.get(hashes, i)), F.lit(False)) == removed))

    removed_words = F.coalesce(F.size(words_of(F.array_join(lines(True), "\n"))), F.lit(0)).cast("bigint")

    def verdict(m: Column, gone: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated * m["n_words"])
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words")],
                        failed.alias("base_failed"), gone.alias("removed_words"),
                        (~failed & (m["n_words"] - gone >= min_left * m["n_words"])).alias("kept"))

    rules = bound(text_measures(body), lambda m: bound(removed_words, lambda gone: verdict(m, gone)))
    return joined.select(*columns, rules.alias("rules"), F.array_join(lines(False), "\n").alias("clean_text"))
