"""Rating-table and document jobs against DuckDB SQL, on generated and odd data."""

from __future__ import annotations

import pytest


def test_table_and_document_forms_agree(spark, sf001):
    """The joined-table question and the document question give the same users
    when the documents are built from the tables."""
    from strata.plans import documents as D
    from strata.plans import ratings as R
    from strata.sources.tables import read_tables
    v, f, r = read_tables(spark, sf001, "viewers", "films", "film_ratings")
    from_tables = [x.user_id for x in R.young_genre_viewers(v, f, r).collect()]
    docs = R.build_rating_docs(v, f, r)
    from_docs = [x.user_id for x in D.doc_young_genre_viewers(docs).collect()]
    assert from_tables == from_docs
