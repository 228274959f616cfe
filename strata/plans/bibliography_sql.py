"""Reference SQL for the bibliography questions, for checking the Spark plans.

Each constant is one DuckDB query over the raw ``pub_records`` table,
written independently of the DataFrame plans (sequential ``replace`` for
references, ``row_number`` for first records, ``NOT EXISTS`` and explicit
sums where the plans use joins and ``regr_slope``). Numeric character
references are not decoded here; the test data holds named ones only.
"""

from __future__ import annotations

from strata.functions.text import XML_ENTITIES, latin1_entities


def _decoded(expr: str) -> str:
    """DuckDB text cleaning: drop tags, replace named references (``&amp;`` last), trim."""
    out = f"regexp_replace({expr}, '</?[A-Za-z][A-Za-z0-9]*(\\s[^<>]*)?/?>', '', 'g')"
    named = {k: v for k, v in latin1_entities().items() if k not in XML_ENTITIES}
    order = sorted(named.items()) + [(k, XML_ENTITIES[k]) for k in ("lt", "gt", "quot", "apos", "amp")]
    for name, char in order:
        out = f"replace({out}, '&{name};', '{char.replace(chr(39), chr(39) * 2)}')"
    return f"regexp_replace({out}, '^\\s+|\\s+$', '', 'g')"


def _year(expr: str) -> str:
    d = _decoded(expr)
    return f"CASE WHEN regexp_full_match({d}, '[+-]?[0-9]+') THEN TRY_CAST({d} AS INTEGER) END"


_AREA_CASE = """CASE booktitle
    WHEN 'SIGMOD Conference' THEN 'Database' WHEN 'VLDB' THEN 'Database' WHEN 'ICDE' THEN 'Database'
    WHEN 'STOC' THEN 'Theory' WHEN 'FOCS' THEN 'Theory' WHEN 'SODA' THEN 'Theory' WHEN 'ICALP' THEN 'Theory'
    WHEN 'SIGCOMM' THEN 'Systems' WHEN 'ISCA' THEN 'Systems' WHEN 'HPCA' THEN 'Systems' WHEN 'PLDI' THEN 'Systems'
    WHEN 'IJCAI' THEN 'ML-AI' WHEN 'ICML' THEN 'ML-AI' WHEN 'NIPS' THEN 'ML-AI' WHEN 'AAAI' THEN 'ML-AI'
    ELSE 'UNKNOWN' END"""

# The three shredded tables plus the area-tagged conference papers, as CTEs.
TABLES_CTE = f"""
WITH first_article AS (
    SELECT rec_key, title AS t, journal AS j, year AS y
    FROM pub_records WHERE kind = 'article'
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY rec_pos) = 1),
article AS (
    SELECT rec_key AS pubkey, {_decoded('t[-1]')} AS title, {_decoded('j[-1]')} AS journal,
           {_year('y[-1]')} AS year
    FROM first_article),
first_inproc AS (
    SELECT rec_key, title AS t, booktitle AS b, year AS y
    FROM pub_records WHERE kind = 'inproceedings'
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY rec_pos) = 1),
inproceedings AS (
    SELECT rec_key AS pubkey, {_decoded('t[-1]')} AS title, {_decoded('b[-1]')} AS booktitle,
           {_year('y[-1]')} AS year
    FROM first_inproc),
tagged AS (SELECT *, {_AREA_CASE} AS area FROM inproceedings),
raw_authors AS (
    SELECT rec_key AS pubkey, unnest(author) AS a FROM pub_records
    WHERE kind IN ('article', 'inproceedings')),
authorship AS (
    SELECT DISTINCT pubkey, {_decoded('a')} AS author FROM raw_authors
    WHERE a IS NOT NULL AND {_decoded('a')} <> ''),
papers AS (
    SELECT pubkey, year, TRUE AS is_journal FROM article
    UNION ALL SELECT pubkey, year, FALSE FROM inproceedings),
pairs AS (
    SELECT DISTINCT d.decade, x.author AS au1, y.author AS au2
    FROM (SELECT DISTINCT pubkey, year - year % 10 AS decade FROM papers WHERE year >= 1950) d
    JOIN authorship x ON x.pubkey = d.pubkey
    JOIN authorship y ON y.pubkey = d.pubkey AND x.author <> y.author)
"""

LOAD_ARTICLES_SQL = TABLES_CTE + "SELECT pubkey, title, journal, year FROM article"

LOAD_INPROCEEDINGS_SQL = TABLES_CTE + "SELECT pubkey, title, booktitle, year FROM inproceedings"

LOAD_AUTHORSHIP_SQL = TABLES_CTE + "SELECT pubkey, author FROM authorship"

TAG_AREAS_SQL = TABLES_CTE + "SELECT pubkey, title, booktitle, year, area FROM tagged"

TABLE_COUNTS_SQL = TABLES_CTE + """
SELECT 'article' AS table_name, (SELECT count(*) FROM article) AS cnt
UNION ALL SELECT 'inproceedings', (SELECT count(*) FROM inproceedings)
UNION ALL SELECT 'authorship', (SELECT count(*) FROM authorship)"""

AUTHORS_IN_N_AREAS_SQL = TABLES_CTE + """
SELECT count(*) AS cnt FROM (
    SELECT a.author FROM authorship a JOIN tagged t ON a.pubkey = t.pubkey
    WHERE t.area <> 'UNKNOWN' GROUP BY a.author HAVING count(DISTINCT t.area) = 2)"""

JOURNAL_LEANING_AUTHORS_SQL = TABLES_CTE + """
SELECT count(*) AS author_n FROM (
    SELECT a.author,
           (SELECT count(*) FROM authorship x JOIN article r ON x.pubkey = r.pubkey
             WHERE x.author = a.author) AS j,
           (SELECT count(*) FROM authorship x JOIN inproceedings r ON x.pubkey = r.pubkey
             WHERE x.author = a.author) AS c
    FROM (SELECT DISTINCT author FROM authorship WHERE author IS NOT NULL) a)
WHERE j > c"""

TOP_AREA_AUTHORS_SQL = TABLES_CTE + """
SELECT a.author, count(*) AS cnt
FROM authorship a JOIN papers p ON a.pubkey = p.pubkey
WHERE p.year >= 2000 AND EXISTS (
    SELECT 1 FROM authorship e JOIN tagged t ON e.pubkey = t.pubkey
    WHERE e.author = a.author AND t.area = 'Database')
GROUP BY a.author ORDER BY cnt DESC, a.author ASC LIMIT 5"""

PAPERS_PER_DECADE_SQL = TABLES_CTE + """
SELECT CAST(min(year) FILTER (WHERE is_journal) AS INTEGER) AS decade,
       count(*) FILTER (WHERE is_journal) AS num_journals,
       count(*) FILTER (WHERE NOT is_journal) AS num_confs
FROM papers WHERE year >= 1950 AND year < 2020
GROUP BY year - year % 10
HAVING count(*) FILTER (WHERE is_journal) > 0 AND count(*) FILTER (WHERE NOT is_journal) > 0"""

COAUTHOR_PAIRS_SQL = TABLES_CTE + "SELECT CAST(decade AS INTEGER) AS decade, au1, au2 FROM pairs"

AREA_COLLABORATIONS_SQL = TABLES_CTE + """
SELECT DISTINCT m.area, CAST(p.decade AS INTEGER) AS decade, p.au1, p.au2
FROM pairs p JOIN (
    SELECT DISTINCT t.area, t.year - t.year % 10 AS decade, a.author
    FROM tagged t JOIN authorship a ON a.pubkey = t.pubkey WHERE t.year IS NOT NULL) m
  ON m.decade = p.decade AND m.author = p.au1"""

AUTHOR_PROFILE_SQL = TABLES_CTE + """,
all_pairs AS (
    SELECT DISTINCT x.author AS au1, y.author AS au2
    FROM authorship x JOIN authorship y ON x.pubkey = y.pubkey AND x.author <> y.author
    WHERE x.pubkey IN (SELECT pubkey FROM papers))
SELECT a.author,
       count(*) FILTER (WHERE p.is_journal) AS num_journals,
       count(*) FILTER (WHERE NOT p.is_journal) AS num_confs,
       coalesce(list_sort(list_distinct(list(t.area) FILTER (WHERE NOT p.is_journal
                AND t.area <> 'UNKNOWN'))), []) AS areas,
       CAST(min(p.year) AS INTEGER) AS first_year, CAST(max(p.year) AS INTEGER) AS last_year,
       coalesce((SELECT count(*) FROM all_pairs c WHERE c.au1 = a.author), 0) AS coauthors
FROM authorship a JOIN papers p ON a.pubkey = p.pubkey
LEFT JOIN tagged t ON NOT p.is_journal AND t.pubkey = p.pubkey
GROUP BY a.author"""

_MEMBERS = """
    SELECT DISTINCT a.author, t.area, t.year - t.year % 10 AS decade
    FROM tagged t JOIN authorship a ON a.pubkey = t.pubkey
    WHERE t.area <> 'UNKNOWN' AND t.year >= 1950"""

AVG_COLLABORATORS_SQL = TABLES_CTE + f""",
members AS ({_MEMBERS}),
partners AS (SELECT decade, au1, count(*) AS n FROM pairs GROUP BY decade, au1)
SELECT CAST(m.decade AS INTEGER) AS decade, m.area, avg(p.n) AS avgcollab
FROM members m JOIN partners p ON p.au1 = m.author AND p.decade = m.decade
GROUP BY m.decade, m.area"""

AVG_COLLABORATORS_CAREER_SQL = TABLES_CTE + """,
members AS (
    SELECT DISTINCT a.author, t.area, t.year - t.year % 10 AS decade
    FROM tagged t JOIN authorship a ON a.pubkey = t.pubkey
    WHERE t.area <> 'UNKNOWN' AND t.year IS NOT NULL AND t.year - t.year % 10 >= 1950),
career AS (
    SELECT au1, count(*) AS n FROM (
        SELECT DISTINCT x.author AS au1, y.author AS au2
        FROM authorship x JOIN authorship y ON x.pubkey = y.pubkey AND x.author <> y.author
        WHERE x.pubkey IN (SELECT pubkey FROM papers)) GROUP BY au1)
SELECT CAST(m.decade AS INTEGER) AS decade, m.area, avg(c.n) AS avgcollab
FROM members m JOIN career c ON c.au1 = m.author
GROUP BY m.decade, m.area"""


def _weighted(area_filter: str) -> str:
    return TABLES_CTE + f""",
papers_in_cell AS (
    SELECT a.author, t.area, t.year - t.year % 10 AS decade, count(*) AS papers
    FROM tagged t JOIN authorship a ON a.pubkey = t.pubkey
    WHERE t.year >= 1950 {area_filter}
    GROUP BY a.author, t.area, t.year - t.year % 10),
partners AS (SELECT decade, au1, count(*) AS n FROM pairs GROUP BY decade, au1)
SELECT CAST(c.decade AS INTEGER) AS decade, c.area,
       CAST(sum(p.n * c.papers) AS DOUBLE) / count(*) AS avgcollab
FROM papers_in_cell c JOIN partners p ON p.au1 = c.author AND p.decade = c.decade
GROUP BY c.decade, c.area"""


AVG_COLLABORATORS_PAPER_WEIGHTED_SQL = _weighted("AND t.area <> 'UNKNOWN'")

AVG_COLLABORATORS_WITH_UNKNOWN_SQL = _weighted("")


def _cells(where: str, smoothing: int, inverted: bool = False) -> str:
    ratio = "CAST(p AS DOUBLE) / a" if inverted else f"CAST(a AS DOUBLE) / (p + {smoothing})"
    return TABLES_CTE + f""",
cells AS (
    SELECT t.area, t.year - t.year % 10 AS decade,
           sum((SELECT count(*) FROM authorship a WHERE a.pubkey = t.pubkey)) AS a,
           count(*) AS p
    FROM tagged t WHERE t.year IS NOT NULL {where}
    GROUP BY t.area, t.year - t.year % 10)
SELECT area, CAST(decade AS INTEGER) AS decade, {ratio} AS y FROM cells WHERE a >= 1"""


def _slope(points_sql: str, by: str = "area") -> str:
    group = f"GROUP BY {by}" if by else ""
    select_by = f"{by}, " if by else ""
    return f"""
SELECT {select_by}CASE WHEN count(*) * sum(decade * decade) - sum(decade) * sum(decade) = 0 THEN NULL
       ELSE (count(*) * sum(decade * y) - sum(decade) * sum(y))
            / (count(*) * sum(CAST(decade AS DOUBLE) * decade) - sum(decade) * sum(decade)) END AS slope
FROM ({points_sql}) {group}"""


_KNOWN_SINCE_1950 = "AND t.area <> 'UNKNOWN' AND t.year >= 1950"

AUTHORS_PER_PAPER_SQL = (
    "SELECT area, decade, y AS avg_art FROM (" + _cells(_KNOWN_SINCE_1950, 0) + ")")

AUTHORS_PER_PAPER_SMOOTHED_SQL = "SELECT area, decade, y AS avg_art FROM (" + _cells("", 1) + ")"

TEAM_SIZE_TREND_SQL = _slope(_cells(_KNOWN_SINCE_1950, 0))

TEAM_SIZE_TREND_ALL_YEARS_SQL = _slope(_cells("AND t.area <> 'UNKNOWN'", 0))

PAPERS_PER_AUTHOR_TREND_SQL = _slope(_cells("AND t.area <> 'UNKNOWN'", 0, inverted=True))

OVERALL_TEAM_SIZE_SLOPE_SQL = _slope(_cells(_KNOWN_SINCE_1950, 0), by="")

# The pair count per decade, stated exactly (the job computes it exactly too).
APPROX_COAUTHOR_PAIR_COUNT_SQL = TABLES_CTE + """
SELECT CAST(decade AS INTEGER) AS decade, CAST(count(*) AS DOUBLE) AS est_pairs
FROM pairs GROUP BY decade"""
