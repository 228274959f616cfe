"""Bibliography jobs against independently written DuckDB SQL, on generated and odd data."""

from __future__ import annotations

import pytest

from strata.jobs import bibliography as J
from strata.plans import bibliography_sql as Q
from tests.conftest import assert_rows_equal, duck_rows

CASES = {
    "load_articles": (J.load_articles, Q.LOAD_ARTICLES_SQL),
    "load_inproceedings": (J.load_inproceedings, Q.LOAD_INPROCEEDINGS_SQL),
    "load_authorship": (J.load_authorship, Q.LOAD_AUTHORSHIP_SQL),
    "tag_areas": (J.tag_areas, Q.TAG_AREAS_SQL),
    "table_counts": (J.table_counts, Q.TABLE_COUNTS_SQL),
    "load_bibliography": (J.load_bibliography, Q.TABLE_COUNTS_SQL),
    "authors_in_n_areas": (J.authors_in_n_areas, Q.AUTHORS_IN_N_AREAS_SQL),
    "journal_leaning_authors": (J.journal_leaning_authors, Q.JOURNAL_LEANING_AUTHORS_SQL),
    "top_area_authors": (J.top_area_authors, Q.TOP_AREA_AUTHORS_SQL),
    "papers_per_decade": (J.papers_per_decade, Q.PAPERS_PER_DECADE_SQL),
    "coauthor_pairs": (J.coauthor_pairs, Q.COAUTHOR_PAIRS_SQL),
    "approx_coauthor_pair_count": (J.approx_coauthor_pair_count, Q.APPROX_COAUTHOR_PAIR_COUNT_SQL),
    "area_collaborations": (J.area_collaborations, Q.AREA_COLLABORATIONS_SQL),
    "author_profile": (J.author_profile, Q.AUTHOR_PROFILE_SQL),
    "avg_collaborators": (J.avg_collaborators, Q.AVG_COLLABORATORS_SQL),
    "avg_collaborators_career": (J.avg_collaborators_career, Q.AVG_COLLABORATORS_CAREER_SQL),
    "avg_collaborators_paper_weighted": (J.avg_collaborators_paper_weighted,
                                         Q.AVG_COLLABORATORS_PAPER_WEIGHTED_SQL),
    "avg_collaborators_with_unknown": (J.avg_collaborators_with_unknown,
                                       Q.AVG_COLLABORATORS_WITH_UNKNOWN_SQL),
    "authors_per_paper": (J.authors_per_paper, Q.AUTHORS_PER_PAPER_SQL),
    "authors_per_paper_smoothed": (J.authors_per_paper_smoothed, Q.AUTHORS_PER_PAPER_SMOOTHED_SQL),
    "team_size_trend": (J.team_size_trend, Q.TEAM_SIZE_TREND_SQL),
    "team_size_trend_all_years": (J.team_size_trend_all_years, Q.TEAM_SIZE_TREND_ALL_YEARS_SQL),
    "papers_per_author_trend": (J.papers_per_author_trend, Q.PAPERS_PER_AUTHOR_TREND_SQL),
    "overall_team_size_slope": (J.overall_team_size_slope, Q.OVERALL_TEAM_SIZE_SLOPE_SQL),
}

ORDERED = {"top_area_authors"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_oracle(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    actual = job(spark, d).collect()
    expected = duck_rows(d, sql)
    assert_rows_equal(actual, expected, ordered=name in ORDERED, rel=1e-7)


def test_sf001_headline(spark, sf001):
    for name in ("top_area_authors", "avg_collaborators", "team_size_trend", "author_profile"):
        job, sql = CASES[name]
        assert_rows_equal(job(spark, sf001).collect(), duck_rows(sf001, sql),
                          ordered=name in ORDERED, rel=1e-7)
