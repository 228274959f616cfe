"""Reference SQL (DuckDB) for the link-graph questions.

Edges are parsed from the raw lines with DuckDB's own string functions, and
PageRank is written out as ten explicit steps, one CTE each.
"""

from __future__ import annotations

EDGES_CTE = r"""
WITH parsed AS (
    SELECT regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS s,
           list_filter(regexp_split_to_array(substr(line, strpos(line, ':') + 1), '\s+'),
                       lambda x: x <> '') AS toks
    FROM link_lines WHERE strpos(line, ':') > 0),
good AS (
    SELECT * FROM parsed
    WHERE regexp_full_match(s, '[+-]?[0-9]+')
      AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0),
edges AS (SELECT CAST(s AS BIGINT) AS src, CAST(unnest(toks) AS BIGINT) AS dst FROM good)
"""

LINK_EDGES_SQL = EDGES_CTE + "SELECT src, dst FROM edges"

LINK_COUNTS_SQL = EDGES_CTE + """
SELECT id, count(*) FILTER (WHERE role = 'in') AS in_links,
           count(*) FILTER (WHERE role = 'out') AS out_links
FROM (SELECT src AS id, 'out' AS role FROM edges UNION ALL SELECT dst, 'in' FROM edges)
GROUP BY id"""

NO_OUTLINKS_SQL = EDGES_CTE + """
SELECT id, title FROM page_titles t
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = t.id) ORDER BY id LIMIT 10"""

NO_INLINKS_SQL = EDGES_CTE + """
SELECT id, title FROM page_titles t
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = t.id) ORDER BY id LIMIT 10"""

LINK_REPORT_SQL = EDGES_CTE + """
SELECT * FROM (
    SELECT 'no_outlinks' AS report, id, title FROM page_titles t
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = t.id) ORDER BY id LIMIT 10)
UNION ALL SELECT * FROM (
    SELECT 'no_inlinks' AS report, id, title FROM page_titles t
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.dst = t.id) ORDER BY id LIMIT 10)"""

UNTITLED_TARGETS_SQL = EDGES_CTE + """
SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS sources FROM edges
WHERE dst NOT IN (SELECT id FROM page_titles) GROUP BY dst"""


def _pagerank_steps(iterations: int = 10, damping: float = 0.85) -> str:
    n = "(SELECT count(*) FROM page_titles)"
    ctes = [
        "weights AS MATERIALIZED (SELECT e.src, e.dst, count(*) / any_value(o.c) AS w FROM edges e "
        "JOIN (SELECT src, CAST(count(*) AS DOUBLE) AS c FROM edges GROUP BY src) o ON o.src = e.src "
        "GROUP BY e.src, e.dst)",
        f"r0 AS MATERIALIZED (SELECT id, 100.0 / {n} AS rank FROM page_titles)",
    ]
    for i in range(1, iterations + 1):
        ctes.append(
            f"r{i} AS MATERIALIZED (SELECT id, {1 - damping} * 100.0 / {n} + {damping} * sum(x) AS rank FROM ("
            f"SELECT id, 0.0 AS x FROM r{i - 1} UNION ALL "
            f"SELECT w.dst, r.rank * w.w FROM r{i - 1} r JOIN weights w ON w.src = r.id"
            f") GROUP BY id)")
    ctes.append(f"ranks AS (SELECT id, rank * 100.0 / (SELECT sum(rank) FROM r{iterations}) AS rank "
                f"FROM r{iterations})")
    return EDGES_CTE + ", " + ",\n".join(ctes) + "\n"


PAGERANK_SQL = _pagerank_steps() + "SELECT id, rank FROM ranks"

TOP_PAGES_SQL = _pagerank_steps() + """
SELECT r.id, t.title, r.rank FROM ranks r JOIN page_titles t ON t.id = r.id
ORDER BY r.rank DESC, r.id ASC LIMIT 10"""

PAGERANK_REPORT_SQL = TOP_PAGES_SQL
