"""Writing web pages as WARC files and reading such files in parallel.

A WARC file is a chain: each record says how long it is, and the next one
follows. Tasks that start in the middle of a file look for the version line that
opens a record, but a page may contain that line too. Every such place is
therefore only a candidate, with the offset of its successor. The chain is then
followed by pointer jumping from the start of each file, and only candidates on
it are records.

Files are written and read by Spark's text source, and can lie in any store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.session import new_run_dir

VERSION = "WARC/1.1\r\n"
#: Opens the version line of a record; the files read may be of version 1.0 or 1.1.
MARK = "WARC/1."
MINOR = ("0\r\n", "1\r\n")
BLANK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", payload: str = "html",
                captured: str = "1970-01-01T00:00:00Z", least_revisit: int = 100) -> None:
    """Write one WARC record for each row, as uncompressed files in a new folder.

    Of pages with the same payload of at least ``least_revisit`` bytes, the one
    with the smallest id is a response, and the others are revisit records that
    refer to it. Repeated rows of that id are all responses, and so are pages
    without an id. A null payload is an empty one. Line breaks in a URL are left
    out, since they would end the header.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload), F.lit(""))
    own = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url).cast("string"), "[\r\n]", "").alias("url"),
                       body.alias("body"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("n"))
    shared = f"{new_run_dir(spark, 'repeated-payloads')}/first"
    (own.where(F.col("n") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("c"))
     .where("c > 1").select("digest", "first").write.parquet(shared))
    rows = own.join(spark.read.parquet(shared), "digest", "left")
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n"), F.lit(BLANK))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record_id(F.col("id")), F.lit("<urn:x-page:>"))),
        F.lit(f"WARC-Date: {captured}"), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))))
    record = F.concat(F.lit(VERSION), head, F.lit(BLANK), http, F.when(revisit, "").otherwise(F.col("body")),
                      F.lit("\r\n\r"))  # the writer ends each row with the last line feed
    rows.select(record).write.option("lineSep", "\n").text(path)


def header(head: Column, name: str) -> Column:
    """The value of a header field, null if it is absent."""
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def headers() -> Column:
    """The header lines of a record in ``value``, which begins with the minor version."""
    return F.substr(F.substring_index("value", BLANK, 1), F.lit(len(MINOR[0]) + 1))


def candidates(spark: SparkSession, path: str, measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Every place where a record may begin: its ``offset``, and ``next``, where its successor would be.

    ``complete`` tells that the piece up to the following candidate is as long as
    the record. Then the measures of its payload are at hand; otherwise its text is.
    """
    pieces = (spark.read.option("lineSep", MARK).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"),
                      F.struct(F.col("_metadata.file_block_start").alias("split"),
                               F.monotonically_increasing_id().alias("line")).alias("row")))
    opens = F.left("value", F.lit(len(MINOR[0]))).isin(*MINOR) & (F.instr("value", BLANK) > 0)
    parsed = (pieces.withColumn("head", F.when(opens, headers()))
              .withColumn("length", header(F.col("head"), "Content-Length").try_cast("bigint"))
              .withColumn("size", F.octet_length("value").cast("bigint") + len(MARK))
              .withColumn("span", F.octet_length("head") + 2 * len(BLANK) + len(VERSION) + F.col("length")))
    complete = F.coalesce(F.col("size") == F.col("span"), F.lit(False))
    return parsed.select("file", "row", "size", "span", "head", complete.alias("complete"),
                         F.when(~complete, F.col("value")).alias("value"), F.xxhash64("value").alias("key"),
                         F.when(complete, block_columns(measures)).alias("block"))


def block_columns(measures: dict[str, Callable[[Column], Column]]) -> Column:
    """A struct of the HTTP header in a record's block and the measures of the payload after it."""
    start = len(MINOR[0]) + F.length("head") + len(BLANK) + 1
    block = F.substr(F.col("value"), start, F.length("value") - start + 1 - len(BLANK))
    http = F.substring_index(block, BLANK, 1)
    payload = F.substr(block, F.length(http) + len(BLANK) + 1)
    return F.struct(http.alias("http"), *[f(payload).alias(name) for name, f in measures.items()])


def on_chain(found: DataFrame) -> DataFrame:
    """Candidates with their offsets and ``valid``, true for those reached from the start of their file.

    Successive candidates that follow one another without a gap form a run, and
    all of a run leaves it by the same pointer. Pointer jumping doubles the
    length of the pointers between runs each round.
    """
    order = Window.partitionBy("file").orderBy("row")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)) - len(MARK)
    placed = found.withColumn("offset", start).where("offset >= 0")  # nothing stands before the first mark
    placed = placed.withColumn("next", F.col("offset") + F.col("span"))
    gap = F.coalesce((F.lag("next").over(order) != F.col("offset")) | (F.lag("span").over(order).isNull()),
                     F.lit(True))
    placed = placed.withColumn("run", F.sum(gap.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    small = reliable_checkpoint(placed.select("file", "row", "offset", "next", "run"))

    exits = small.groupBy("file", "run").agg(F.max(F.struct("offset", "next"))["next"].alias("exit"))
    jumps = reliable_checkpoint(
        exits.join(small.select("file", F.col("offset").alias("exit"), F.col("run").alias("to")), ["file", "exit"])
        .select("file", "run", "to", F.col("exit").alias("entry")))
    reached = small.where("offset = 0").select("file", "run", F.lit(0).cast("bigint").alias("entry"))
    count = -1
    while not jumps.isEmpty():
        steps = jumps.select("file", "run", "to", F.col("entry").alias("at"))
        reached = reliable_checkpoint(reached.unionByName(
            reached.join(steps, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("entry")))
            .distinct())
        before, count = count, reached.count()
        if count == before:
            break
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("at"))
        jumps = reliable_checkpoint(jumps.join(onward, ["file", "to"])
                                    .select("file", "run", F.col("last").alias("to"), F.col("at").alias("entry")))
    valid = small.join(reached, ["file", "run"], "left")
    return valid.select("file", "row", "offset", "next",
                        F.coalesce(F.col("offset") >= F.col("entry"), F.lit(False)).alias("valid"))


def read_records(spark: SparkSession, path: str, measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row for each record: ``file``, ``offset``, its headers ``head`` and ``http``, and the measures.

    ``measures`` maps a column name to a function of the payload column; use the
    identity to get the payload itself. A record that the end of its file cuts
    short is left out. Only records that contain the start of a version line are put
    together from several pieces.
    """
    found = reliable_checkpoint(candidates(spark, path, measures))
    chain = reliable_checkpoint(on_chain(found.select("file", "row", "size", "span")))
    rows = found.join(chain, ["file", "row"])
    whole = rows.where("valid AND complete").select("file", "offset", "head", "block.*")

    order = Window.partitionBy("file").orderBy("offset")
    owned = chain.withColumn("owner", F.last(F.when(F.col("valid"), F.struct("offset", "next")), True).over(order))
    broken = (found.where(~F.col("complete")).select("file", "row").join(chain.where("valid"), ["file", "row"])
              .select("file", F.col("offset").alias("begin")))
    parts = reliable_checkpoint(
        owned.select("file", "row", "offset", F.col("owner.offset").alias("begin"), F.col("owner.next").alias("end"))
        .join(broken, ["file", "begin"]).join(found.select("file", "row", "value", "key"), ["file", "row"]))
    if parts.isEmpty():
        return whole
    again = (spark.read.option("lineSep", MARK).text(path).select("value", F.xxhash64("value").alias("key"))
             .join(parts.where("value IS NULL").select("key").distinct(), "key")
             .groupBy("key").agg(F.first("value").alias("text")))
    glued = (parts.join(again, "key", "left").groupBy("file", "begin", "end")
             .agg(F.sort_array(F.collect_list(F.struct("offset", F.coalesce("value", "text").alias("v")))).alias("p"))
             .select("file", F.col("begin").alias("offset"), (F.col("end") - F.col("begin")).alias("span"),
                     F.array_join(F.transform("p", lambda x: x["v"]), MARK).alias("value"))
             .where(F.octet_length("value") + len(MARK) == F.col("span"))
             .withColumn("head", headers()))
    return whole.unionByName(glued.select("file", "offset", "head", block_columns(measures).alias("block"))
                             .select("file", "offset", "head", "block.*"))


def page_report(records: DataFrame) -> DataFrame:
    """What the records of `write_pages` say of each page, with size and digest of its full payload.

    ``records`` needs the measures ``size`` and ``digest``. A revisit record has
    no payload of its own; its HTTP header and payload digest describe that of the
    page it refers to.
    """
    kind = header(F.col("head"), "WARC-Type")
    revisit = kind == "revisit"
    page = r"<urn:x-page:(-?\d+)>"
    stated = F.regexp_extract(header(F.col("head"), "WARC-Payload-Digest"), "^sha256:(.*)$", 1)
    return records.select(
        F.regexp_extract(header(F.col("head"), "WARC-Record-ID"), page, 1).try_cast("bigint").alias("page_id"),
        F.when(revisit, header(F.col("http"), "Content-Length").try_cast("bigint")).otherwise(F.col("size")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.col("digest")).alias("payload_digest"), kind.alias("record_type"),
        F.regexp_extract(header(F.col("head"), "WARC-Refers-To"), page, 1).try_cast("bigint").alias("refers_to"))
