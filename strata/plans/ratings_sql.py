"""Reference SQL (DuckDB) for the rating-table and document questions.

Written with ``EXISTS`` / ``IN`` subqueries and ``CASE`` where the plans use
semi-joins and chained ``when``, as an independent statement of each answer.
"""

LOVED_MOVIE_COUNT_SQL = """
SELECT count(DISTINCT r.movie_id) AS number FROM film_ratings r
WHERE r.rating >= 4
  AND EXISTS (SELECT 1 FROM viewers v WHERE v.user_id = r.user_id AND v.zipcode = '27708')
  AND EXISTS (SELECT 1 FROM films f WHERE f.movie_id = r.movie_id AND f.is_action)"""

LOVED_MOVIE_COUNT_ALL_SQL = LOVED_MOVIE_COUNT_SQL.replace("count(DISTINCT r.movie_id)", "count(*)")

SENIOR_RATINGS_SQL = """
SELECT r.user_id, f.movie_title FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
WHERE r.rating >= 3 AND f.release_date LIKE '%1997'
  AND r.user_id IN (SELECT user_id FROM viewers WHERE age > 68)
ORDER BY r.user_id, f.movie_title"""

YOUNG_GENRE_VIEWERS_SQL = """
SELECT r.user_id FROM film_ratings r
WHERE r.user_id IN (SELECT user_id FROM viewers WHERE age < 15)
  AND r.movie_id IN (SELECT movie_id FROM films WHERE is_horror)
GROUP BY r.user_id HAVING count(*) >= 2 ORDER BY r.user_id"""

YOUNG_GENRE_VIEWERS_DISTINCT_SQL = YOUNG_GENRE_VIEWERS_SQL.replace(
    "count(*) >= 2", "count(DISTINCT r.movie_id) >= 2")

BUILD_RATING_DOCS_SQL = """
SELECT r.user_id, v.age, f.movie_title, f.release_date, r.rating,
       {'Action': f.is_action, 'Adventure': f.is_adventure, 'Animation': f.is_animation,
        'Horror': f.is_horror} AS genre
FROM film_ratings r JOIN viewers v ON v.user_id = r.user_id JOIN films f ON f.movie_id = r.movie_id"""

_LABELLED = """
SELECT *, CASE WHEN rating < 2 THEN 'bad' WHEN rating >= 2 AND rating < 4 THEN 'ok'
               WHEN rating >= 4 THEN 'great' END AS summary
FROM rating_docs"""

DOC_MATCH_COUNT_SQL = """
SELECT count(*) AS cnt FROM rating_docs
WHERE regexp_matches(release_date, '1995') AND struct_extract(genre, 'Animation')"""

DOC_YOUNG_GENRE_VIEWERS_SQL = """
SELECT user_id FROM rating_docs
WHERE age < 15 AND struct_extract(genre, 'Horror') AND user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2 ORDER BY user_id"""

DOC_LABEL_RATINGS_SQL = _LABELLED

DOC_LABEL_COUNTS_SQL = f"""
SELECT summary, count(*) AS count FROM ({_LABELLED})
GROUP BY summary ORDER BY count ASC, summary ASC NULLS FIRST"""

DOC_TOP_RATED_SQL = """
SELECT movie_title, avg(rating) AS average_rating FROM rating_docs
WHERE struct_extract(genre, 'Adventure')
GROUP BY movie_title HAVING count(*) >= 100
ORDER BY average_rating DESC NULLS LAST, movie_title ASC LIMIT 20"""

DOC_LABELS_BY_YEAR_SQL = f"""
SELECT substr(release_date, 8, 4) AS year, summary, count(*) AS count FROM ({_LABELLED})
WHERE release_date IS NOT NULL AND substr(release_date, 8, 4) <> ''
GROUP BY 1, 2 ORDER BY year ASC, summary DESC NULLS LAST LIMIT 100"""
