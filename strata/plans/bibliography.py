"""Questions over the bibliography tables.

Inputs are the three shredded tables: ``article(pubkey, title, journal,
year)``, ``inproceedings(pubkey, title, booktitle, year)`` (with ``area``
after :func:`tag_areas`) and ``authorship(pubkey, author)``.

A key present in both paper tables is two papers, each judged by its own
year. A "known" area is any area other than ``UNKNOWN``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import decade
from strata.operators import cooccurrence
from strata.operators.cores import core_numbers
from strata.operators.distances import distances_from
from strata.operators.lineage import reliable_checkpoint
from strata.operators.regression import least_squares_slope
from strata.operators.segments import segment_lines

UNKNOWN = "UNKNOWN"

# Authors are dealt into at least this many parts when partners are counted. A
# paper's author list is sent to each part once at most.
PAIR_THRESHOLD = 64

# Research area of each conference venue (exact, case-sensitive venue names).
DEFAULT_AREAS: dict[str, str] = {
    "SIGMOD Conference": "Database", "VLDB": "Database", "ICDE": "Database",
    "STOC": "Theory", "FOCS": "Theory", "SODA": "Theory", "ICALP": "Theory",
    "SIGCOMM": "Systems", "ISCA": "Systems", "HPCA": "Systems", "PLDI": "Systems",
    "IJCAI": "ML-AI", "ICML": "ML-AI", "NIPS": "ML-AI", "AAAI": "ML-AI",
}


# ---------------------------------------------------------------- areas

def area_of(venue: Column, mapping: Mapping[str, str] | None = None,
            default: str = UNKNOWN) -> Column:
    """Area of a venue by exact lookup in a literal map; ``default`` otherwise.

    The mapping is a constant map expression, so tagging needs no join.
    """
    mapping = DEFAULT_AREAS if mapping is None else mapping
    pairs = []
    for v, a in mapping.items():
        pairs += [F.lit(v), F.lit(a)]
    lookup = F.try_element_at(F.create_map(*pairs), venue)
    return F.when(venue.isNull(), F.lit(default)).otherwise(F.coalesce(lookup, F.lit(default)))


def tag_areas(inproceedings: DataFrame, mapping: Mapping[str, str] | None = None,
              default: str = UNKNOWN) -> DataFrame:
    """Add ``area``: the venue's area, or ``default`` for any other or missing venue."""
    return inproceedings.withColumn("area", area_of(F.col("booktitle"), mapping, default))


# ---------------------------------------------------------------- shared steps

def _papers(article: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """(pubkey, year, is_journal) for both paper tables; a key in both gives two rows."""
    return (article.select("pubkey", "year", F.lit(True).alias("is_journal"))
            .unionByName(inproceedings.select("pubkey", "year", F.lit(False).alias("is_journal"))))


def _area_papers(article: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """(pubkey, year, is_journal, area) for both paper tables; journal papers have no area."""
    return (article.select("pubkey", "year", F.lit(True).alias("is_journal"), F.lit(None).cast("string").alias("area"))
            .unionByName(inproceedings.select("pubkey", "year", F.lit(False).alias("is_journal"), "area")))


def _dated_papers(article: DataFrame, inproceedings: DataFrame, since: int | None) -> DataFrame:
    """Distinct (pubkey, decade) of papers of either kind with a year (>= since)."""
    p = _papers(article, inproceedings).where(F.col("year").isNotNull())
    if since is not None:
        p = p.where(F.col("year") >= since)
    return p.select("pubkey", decade(F.col("year")).alias("decade")).distinct()


def _conference_cells(inproceedings: DataFrame, since: int | None, known_only: bool,
                      period: Callable[[Column], Column] = decade) -> DataFrame:
    """(pubkey, area, decade) of dated conference papers; ``period`` may give other spans than decades."""
    c = inproceedings.where(F.col("year").isNotNull())
    if known_only:
        c = c.where(F.col("area") != UNKNOWN)
    c = c.select("pubkey", "area", "year", period(F.col("year")).alias("decade"))
    if since is not None:
        c = c.where(F.col("year") >= since)
    return c.drop("year")


def partner_counts(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                   since: int | None = 1950, threshold: int = PAIR_THRESHOLD) -> DataFrame:
    """partners(au1, decade): distinct co-authors of an author within a decade.

    Counted exactly without sending pairs between tasks (see
    :mod:`strata.operators.cooccurrence`), and reduced to one row per author
    and decade before any later join.
    """
    dated = _dated_papers(article, inproceedings, since)
    members = authorship.join(dated, "pubkey")
    return (cooccurrence.partner_counts(members, ["decade"], "pubkey", "author", threshold)
            .withColumnRenamed("author", "au1"))


def _partners_and_areas(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame, since: int | None,
                        known_only: bool) -> DataFrame:
    """(decade, author, partners, cells): partners in the decade, and the area of each conference paper in it."""
    papers = _area_papers(article, inproceedings).where(F.col("year").isNotNull())
    if since is not None:
        papers = papers.where(F.col("year") >= since)
    counted = ~F.col("is_journal") & (F.col("area") != UNKNOWN if known_only else F.lit(True))
    members = authorship.join(papers.select("pubkey", decade(F.col("year")).alias("decade"),
                                            F.when(counted, F.struct("area")).alias("cell")), "pubkey")
    return (cooccurrence.partner_counts(members, ["decade"], "pubkey", "author", PAIR_THRESHOLD,
                                        facts={"cells": F.collect_list("cell")})
            .where(F.col("partners").isNotNull()))


# ---------------------------------------------------------------- counts

def table_counts(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame) -> DataFrame:
    """(table_name, cnt): row counts of the three tables, always three rows."""
    parts = [(n, t) for n, t in (("article", article), ("inproceedings", inproceedings),
                                 ("authorship", authorship))]
    out = None
    for name, table in parts:
        c = table.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("table_name"), "cnt")
        out = c if out is None else out.unionByName(c)
    return out


def authors_in_n_areas(inproceedings: DataFrame, authorship: DataFrame, n: int = 2) -> DataFrame:
    """(cnt): authors whose conference papers span exactly ``n`` known areas."""
    areas = (authorship.join(inproceedings.where(F.col("area") != UNKNOWN).select("pubkey", "area"),
                             "pubkey")
             .select("author", "area").distinct()
             .groupBy("author").agg(F.count(F.lit(1)).alias("areas")))
    return areas.where(F.col("areas") == n).agg(F.count(F.lit(1)).alias("cnt"))


def journal_leaning_authors(article: DataFrame, inproceedings: DataFrame,
                            authorship: DataFrame) -> DataFrame:
    """(author_n): authors with strictly more journal than conference papers.

    One conditional aggregate per author covers authors with no conference
    paper, with no anti-join or NOT IN.
    """
    per_author = (authorship.where(F.col("author").isNotNull())
                  .join(_papers(article, inproceedings).select("pubkey", "is_journal"), "pubkey")
                  .groupBy("author")
                  .agg(F.count_if(F.col("is_journal")).alias("j"),
                       F.count_if(~F.col("is_journal")).alias("c")))
    return per_author.where(F.col("j") > F.col("c")).agg(F.count(F.lit(1)).alias("author_n"))


def top_area_authors(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                     area: str = "Database", since: int = 2000, k: int = 5) -> DataFrame:
    """(author, cnt): the top ``k`` authors by papers since ``since``.

    Eligible authors have a conference paper in ``area`` (any year). cnt
    counts their papers of both kinds with year >= since. Ordered by cnt
    descending, then author; ties at place k are cut by name.
    """
    eligible = (authorship.join(inproceedings.where(F.col("area") == area).select("pubkey"),
                                "pubkey", "left_semi")
                .select("author"))
    recent = _papers(article, inproceedings).where(F.col("year") >= since).select("pubkey")
    counts = (authorship.join(recent, "pubkey")
              .join(eligible.distinct(), "author", "left_semi")
              .groupBy("author").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.orderBy(F.col("cnt").desc(), F.col("author").asc()).limit(k)


def papers_per_decade(article: DataFrame, inproceedings: DataFrame,
                      start: int = 1950, end: int = 2020) -> DataFrame:
    """(decade, num_journals, num_confs) for decades holding both kinds.

    Years run from ``start`` (inclusive) to ``end`` (exclusive). The decade
    label is the group's smallest journal year, so it may read 1953.
    """
    p = _papers(article, inproceedings)
    p = p.where((F.col("year") >= start) & (F.col("year") < end))
    g = (p.groupBy(decade(F.col("year")).alias("grp"))
         .agg(F.count_if(F.col("is_journal")).alias("num_journals"),
              F.count_if(~F.col("is_journal")).alias("num_confs"),
              F.min(F.when(F.col("is_journal"), F.col("year"))).alias("decade")))
    return (g.where((F.col("num_journals") > 0) & (F.col("num_confs") > 0))
            .select(F.col("decade").cast("int"), "num_journals", "num_confs"))


# ---------------------------------------------------------------- collaboration

def coauthor_pairs(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                   since: int | None = 1950) -> DataFrame:
    """(decade, au1, au2): distinct ordered pairs of different authors sharing a paper.

    Papers of either kind with year >= since. Symmetric by construction. No
    paper's author list is capped.
    """
    dated = _dated_papers(article, inproceedings, since)
    authors = authorship.join(dated, "pubkey")
    pairs = cooccurrence.member_pairs(authors, ["pubkey", "decade"], "author", ("au1", "au2"), by=["decade"])
    return pairs.select("decade", "au1", "au2").distinct()


def area_collaborations(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                        since: int | None = 1950) -> DataFrame:
    """(area, decade, au1, au2): co-author pairs under each area au1 published in.

    Memberships are the (area, decade, author) of dated conference papers,
    UNKNOWN included; a pair appears once per area of its first author in
    that decade.
    """
    members = (_conference_cells(inproceedings, None, known_only=False)
               .join(authorship, "pubkey")
               .select("area", "decade", F.col("author").alias("au1")).distinct())
    pairs = coauthor_pairs(article, inproceedings, authorship, since)
    return pairs.join(members.hint("shuffle_hash"), ["decade", "au1"]).select("area", "decade", "au1", "au2")


def author_profile(article: DataFrame, inproceedings: DataFrame,
                   authorship: DataFrame) -> DataFrame:
    """One row per author: paper counts by kind, known areas, active years, co-authors."""
    members = authorship.join(_area_papers(article, inproceedings), "pubkey")
    known = ~F.col("is_journal") & (F.col("area") != UNKNOWN)
    found = cooccurrence.partner_counts(members, [], "pubkey", "author", PAIR_THRESHOLD, name="coauthors", facts={
        "num_journals": F.count_if("is_journal"),
        "num_confs": F.count_if(~F.col("is_journal")),
        "areas": F.array_sort(F.collect_set(F.when(known, F.col("area")))),
        "first_year": F.min("year").cast("int"),
        "last_year": F.max("year").cast("int")})
    return found.select("author", "num_journals", "num_confs", "areas", "first_year", "last_year",
                        F.coalesce(F.col("coauthors"), F.lit(0)).cast("bigint").alias("coauthors"))


def approx_coauthor_pair_count(article: DataFrame, inproceedings: DataFrame,
                               authorship: DataFrame, since: int | None = 1950,
                               threshold: int = PAIR_THRESHOLD) -> DataFrame:
    """(decade, est_pairs): number of distinct ordered co-author pairs per decade.

    Each ordered pair (au1, au2) of a decade is one partner of au1, so the
    count is the sum of the partner counts, which are exact. The estimate
    therefore has no error, and no step stores the pairs or sends them
    between tasks.
    """
    partners = partner_counts(article, inproceedings, authorship, since, threshold)
    return (partners.groupBy("decade")
            .agg(F.sum("partners").cast("double").alias("est_pairs")))


def approx_authors_per_area(inproceedings: DataFrame, authorship: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """(area, decade, est_authors): sketch estimate of distinct authors per known area and decade."""
    cells = _conference_cells(inproceedings, None, known_only=True)
    return (cells.join(authorship, "pubkey").groupBy("area", "decade")
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("est_authors")))


def avg_collaborators(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                      since: int = 1950) -> DataFrame:
    """(decade, area, avgcollab): mean partners in the decade of authors with a paper there.

    Memberships are distinct (author, area, decade) of known-area
    conference papers; partners come from papers of either kind. Members
    with no partner are left out.
    """
    found = _partners_and_areas(article, inproceedings, authorship, since, known_only=True)
    return (found.select("decade", "partners", F.explode(F.array_distinct("cells")).alias("cell"))
            .groupBy("decade", "cell.area").agg(F.avg("partners").alias("avgcollab")))


def avg_collaborators_career(article: DataFrame, inproceedings: DataFrame,
                             authorship: DataFrame, since: int = 1950) -> DataFrame:
    """avg_collaborators with each author's co-authors counted over the whole career."""
    when = decade(F.col("year"))
    counted = ~F.col("is_journal") & (F.col("area") != UNKNOWN) & (when >= since)
    papers = _area_papers(article, inproceedings).select(
        "pubkey", F.when(counted, F.struct(when.alias("decade"), "area")).alias("cell"))
    found = cooccurrence.partner_counts(authorship.join(papers, "pubkey"), [], "pubkey", "author", PAIR_THRESHOLD,
                                        name="coauthors", facts={"cells": F.collect_set("cell")})
    return (found.where(F.col("coauthors").isNotNull()).select("coauthors", F.explode("cells").alias("cell"))
            .groupBy("cell.decade", "cell.area").agg(F.avg("coauthors").alias("avgcollab")))


def avg_collaborators_paper_weighted(article: DataFrame, inproceedings: DataFrame,
                                     authorship: DataFrame, since: int = 1950,
                                     include_unknown: bool = False) -> DataFrame:
    """Partners weighted by the author's conference papers in the cell, over distinct authors."""
    found = _partners_and_areas(article, inproceedings, authorship, since, known_only=not include_unknown)
    cells = found.select("decade", "partners", "cells", F.explode(F.array_distinct("cells")).alias("cell"))
    papers = F.size(F.filter("cells", lambda c: c.eqNullSafe(F.col("cell"))))
    return (cells.groupBy("decade", "cell.area")
            .agg((F.sum(F.col("partners") * papers) / F.count(F.lit(1))).cast("double").alias("avgcollab")))


def avg_collaborators_with_unknown(article: DataFrame, inproceedings: DataFrame,
                                   authorship: DataFrame, since: int = 1950) -> DataFrame:
    """avg_collaborators_paper_weighted with UNKNOWN as one more area."""
    return avg_collaborators_paper_weighted(article, inproceedings, authorship, since,
                                            include_unknown=True)


# ---------------------------------------------------------------- team size

def _cell_counts(inproceedings: DataFrame, authorship: DataFrame, since: int | None,
                 known_only: bool, period: Callable[[Column], Column] = decade) -> DataFrame:
    """(area, decade, a, p): authorship rows and papers per conference cell.

    Authorship is counted per paper before the join, so the join is one row
    per paper. Authorless papers count in p. Cells with a = 0 are dropped.
    """
    per_paper = authorship.groupBy("pubkey").agg(F.count(F.lit(1)).alias("n"))
    cells = _conference_cells(inproceedings, since, known_only, period=period)
    return (cells.join(per_paper, "pubkey", "left")
            .groupBy("area", "decade")
            .agg(F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("a"),
                 F.count(F.lit(1)).alias("p"))
            .where(F.col("a") >= 1))


def authors_per_paper(inproceedings: DataFrame, authorship: DataFrame, since: int | None = 1950,
                      include_unknown: bool = False, smoothing: int = 0) -> DataFrame:
    """(area, decade, avg_art): authorship rows per conference paper in each cell.

    ``smoothing`` is added to each cell's paper count.
    """
    c = _cell_counts(inproceedings, authorship, since, known_only=not include_unknown)
    return c.select("area", "decade",
                    (F.col("a") / (F.col("p") + F.lit(smoothing))).cast("double").alias("avg_art"))


def authors_per_paper_smoothed(inproceedings: DataFrame, authorship: DataFrame) -> DataFrame:
    """Every area including UNKNOWN, no year limit, one added to each paper count."""
    return authors_per_paper(inproceedings, authorship, since=None, include_unknown=True,
                             smoothing=1)


def team_size_trend(inproceedings: DataFrame, authorship: DataFrame,
                    since: int | None = 1950) -> DataFrame:
    """(area, slope): least-squares slope per year of authors per paper across decades."""
    points = authors_per_paper(inproceedings, authorship, since)
    return least_squares_slope(points, "decade", "avg_art", by=["area"])


def papers_per_author_trend(inproceedings: DataFrame, authorship: DataFrame,
                            since: int | None = None) -> DataFrame:
    """(area, slope): slope per year of conference papers per authorship row."""
    c = _cell_counts(inproceedings, authorship, since, known_only=True)
    points = c.select("area", "decade", (F.col("p") / F.col("a")).alias("y"))
    return least_squares_slope(points, "decade", "y", by=["area"])


def overall_team_size_slope(inproceedings: DataFrame, authorship: DataFrame,
                            since: int | None = 1950) -> DataFrame:
    """(slope): one least-squares slope through every known area's points together."""
    points = authors_per_paper(inproceedings, authorship, since)
    return least_squares_slope(points, "decade", "avg_art")


# ---------------------------------------------------------------- distances

def coauthor_distances(authorship: DataFrame, author: str | None = None) -> DataFrame:
    """(author, distance): the fewest co-authorship steps from ``author`` to everyone reachable.

    By default from the author with the most papers, the first by name of several.
    """
    if author is None:
        busiest = (authorship.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.desc("n"), "author").first())
        author = busiest.author if busiest else ""
    return distances_from(authorship, "pubkey", "author", author)


# ---------------------------------------------------------------- groups and spans

def author_cores(authorship: DataFrame) -> DataFrame:
    """(author, core): the largest k such that the author is in a group where all have k co-authors in the group.

    Authors take part as numbers, which keeps the many rounds over all pairs small.
    """
    names = reliable_checkpoint(authorship.select("author").distinct().withColumn("a", F.monotonically_increasing_id()))
    members = authorship.join(names, "author").select("pubkey", "a")
    pairs = cooccurrence.member_pairs(members, ["pubkey"], "a", ("a", "b")).select("a", "b").distinct()
    return (names.join(core_numbers(pairs), "a", "left")
            .select("author", F.coalesce("core", F.lit(0)).alias("core")))


def yearly_author_summaries(article: DataFrame, inproceedings: DataFrame, authorship: DataFrame,
                            precision: int = 14) -> DataFrame:
    """(year, authors): for each year with papers, a sketch of their distinct authors.

    Sketches take about 2^precision bytes each, whatever the number of papers. Their typical error is
    0.7 % at the default precision.
    """
    years = _papers(article, inproceedings).where(F.col("year").isNotNull()).select("pubkey", "year").distinct()
    return (years.join(authorship, "pubkey").groupBy("year")
            .agg(F.hll_sketch_agg("author", F.lit(precision)).alias("authors")))


def authors_by_span(summaries: DataFrame) -> DataFrame:
    """(from_year, to_year, est_authors): distinct authors in every span of years, from yearly summaries alone.

    Each summary goes to the spans that cover its year. Spans start and end in years that have a summary, so
    there are at most as many as pairs of years.
    """
    years = summaries.agg(F.array_sort(F.collect_set("year")).alias("years"))
    spans = (years.select("years", F.explode("years").alias("from_year"))
             .select("years", "from_year", F.explode(F.filter("years", lambda y: y >= F.col("from_year"))).alias("to_year"))
             .select("from_year", "to_year", F.explode(
                 F.filter("years", lambda y: y.between(F.col("from_year"), F.col("to_year")))).alias("year")))
    return (spans.join(summaries, "year").groupBy("from_year", "to_year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("est_authors")))


def team_size_breaks(inproceedings: DataFrame, authorship: DataFrame, since: int | None = 1950, parts: int = 3,
                     min_years: int = 5) -> DataFrame:
    """(area, from_year, to_year, slope): the spans in which team size followed one trend, per known area.

    The yearly numbers of authors per conference paper are cut into ``parts`` runs of at least ``min_years``
    points where straight lines fit best.
    """
    points = (_cell_counts(inproceedings, authorship, since, known_only=True, period=lambda year: year)
              .select("area", F.col("decade").alias("year"), (F.col("a") / F.col("p")).alias("size")))
    return segment_lines(points, "area", "year", "size", parts, min_years).toDF("area", "from_year", "to_year", "slope")
