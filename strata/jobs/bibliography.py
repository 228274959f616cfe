"""Bibliography jobs: ``job(spark, data_dir)`` over the stored ``pub_records`` table.

Each job reads the records with their explicit schema, shreds them into the
article, inproceedings (area-tagged) and authorship tables, and answers one
question. The plans themselves live in :mod:`strata.plans.bibliography`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import bibliography as B
from strata.plans.load import load_bibliography as _load
from strata.plans.titles import all_papers, search_titles, write_title_index
from strata.plans.titles import duplicate_papers as _duplicate_papers
from strata.session import new_run_dir
from strata.sinks.tables import write_table
from strata.sources.bibliography import (
    PAPER_KINDS,
    shred_articles,
    shred_authorship,
    shred_inproceedings,
)
from strata.sources.tables import read_table


class Tables(NamedTuple):
    article: DataFrame
    inproceedings: DataFrame
    authorship: DataFrame


def bibliography_tables(spark: SparkSession, data_dir: str, tagged: bool = True,
                        slim: bool = False) -> Tables:
    """The three tables shredded from pub_records; conference papers area-tagged.

    ``slim`` keeps only keys, venues and years of papers (no titles), for
    questions that never read titles.
    """
    needed = ["rec_pos", "rec_key", "kind", "author", "year", "booktitle"]
    if not slim:
        needed += ["title", "journal"]
    records = (read_table(spark, data_dir, "pub_records")
               .select(*needed).where(F.col("kind").isin(*PAPER_KINDS)))
    art_fields = ["year"] if slim else None
    inp_fields = ["booktitle", "year"] if slim else None
    inproc = shred_inproceedings(records, fields=inp_fields)
    if tagged:
        inproc = B.tag_areas(inproc)
    return Tables(shred_articles(records, fields=art_fields), inproc, shred_authorship(records))


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and return what was written."""
    path = f"{new_run_dir(spark, 'load')}/{name}"
    write_table(table, path)
    return spark.read.parquet(path)


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the article table."""
    return _stored(spark, bibliography_tables(spark, data_dir).article, "article")


def load_inproceedings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of conference papers."""
    return _stored(spark, bibliography_tables(spark, data_dir, tagged=False).inproceedings, "inproceedings")


def load_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of papers and their authors."""
    return _stored(spark, bibliography_tables(spark, data_dir).authorship, "authorship")


def load_bibliography(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three tables and return their row counts.

    A second load into the same ``out_dir`` replaces the first. Without it, the tables go to
    a fresh folder under the checkpoint root.
    """
    records = read_table(spark, data_dir, "pub_records")
    return _load(spark, records, out_dir or new_run_dir(spark, "bibliography"))


def tag_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-tagged conference papers, also written as a table to a fresh folder."""
    tagged = bibliography_tables(spark, data_dir).inproceedings
    path = f"{new_run_dir(spark, 'tag-areas')}/inproceedings"
    write_table(tagged, path)
    return spark.read.parquet(path)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, tagged=False)
    return B.table_counts(*t)


def authors_in_n_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.authors_in_n_areas(t.inproceedings, t.authorship)


def journal_leaning_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.journal_leaning_authors(*bibliography_tables(spark, data_dir, tagged=False, slim=True))


def top_area_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_area_authors(*bibliography_tables(spark, data_dir, slim=True))


def papers_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, tagged=False, slim=True)
    return B.papers_per_decade(t.article, t.inproceedings)


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.coauthor_pairs(*bibliography_tables(spark, data_dir, tagged=False, slim=True))


def area_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.area_collaborations(*bibliography_tables(spark, data_dir, slim=True))


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.author_profile(*bibliography_tables(spark, data_dir, slim=True))


def approx_coauthor_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_coauthor_pair_count(*bibliography_tables(spark, data_dir, tagged=False, slim=True))


def approx_authors_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.approx_authors_per_area(t.inproceedings, t.authorship)


def avg_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.avg_collaborators(*bibliography_tables(spark, data_dir, slim=True))


def avg_collaborators_career(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.avg_collaborators_career(*bibliography_tables(spark, data_dir, slim=True))


def avg_collaborators_paper_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.avg_collaborators_paper_weighted(*bibliography_tables(spark, data_dir, slim=True))


def avg_collaborators_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.avg_collaborators_with_unknown(*bibliography_tables(spark, data_dir, slim=True))


def authors_per_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.authors_per_paper(t.inproceedings, t.authorship)


def authors_per_paper_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.authors_per_paper_smoothed(t.inproceedings, t.authorship)


def team_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.team_size_trend(t.inproceedings, t.authorship, since=1950)


def team_size_trend_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.team_size_trend(t.inproceedings, t.authorship, since=None)


def papers_per_author_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.papers_per_author_trend(t.inproceedings, t.authorship)


def overall_team_size_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.overall_team_size_slope(t.inproceedings, t.authorship)


def coauthor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.coauthor_distances(shred_authorship(read_table(spark, data_dir, "pub_records")))


def _titled_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "pub_records")
    return all_papers(shred_articles(records, fields=["title"]), shred_inproceedings(records, fields=["title"]))


def search_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index of all titles, then answer the default searches from it."""
    index_dir = new_run_dir(spark, "title-index")
    write_title_index(spark, _titled_papers(spark, data_dir), index_dir)
    return search_titles(spark, index_dir)


def duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _duplicate_papers(_titled_papers(spark, data_dir))


def author_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.author_cores(shred_authorship(read_table(spark, data_dir, "pub_records")))


def authors_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one author summary per year, and answer every span of years from the written summaries."""
    tables = bibliography_tables(spark, data_dir, tagged=False, slim=True)
    return B.authors_by_span(_stored(spark, B.yearly_author_summaries(*tables), "yearly_authors"))


def team_size_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = bibliography_tables(spark, data_dir, slim=True)
    return B.team_size_breaks(t.inproceedings, t.authorship)
