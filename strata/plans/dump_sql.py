"""Reference SQL (DuckDB) for record validation."""

BIBLIOGRAPHY_QUALITY_REPORT_SQL = """
WITH flagged AS (
    SELECT r.kind, r.rec_pos,
           EXISTS (SELECT 1 FROM pub_records e WHERE e.rec_key = r.rec_key AND e.rec_pos < r.rec_pos)
             AS repeated_key,
           coalesce(len(r.title), 0) = 0 AS no_title,
           (r.kind = 'article' AND coalesce(len(r.journal), 0) = 0)
             OR (r.kind = 'inproceedings' AND coalesce(len(r.booktitle), 0) = 0) AS no_venue,
           coalesce(len(r.year), 0) = 0 AS no_year,
           coalesce(len(r.year), 0) > 0
             AND NOT coalesce(regexp_full_match(trim(r.year[-1]), '[+-]?[0-9]+'), FALSE) AS bad_year,
           coalesce(len(r.title), 0) > 1 OR coalesce(len(r.year), 0) > 1 AS many_values,
           r.kind NOT IN ('proceedings', 'www') AND coalesce(len(r.author), 0) = 0 AS no_author
    FROM pub_records r)
SELECT kind, defect, count(*) AS records FROM (
    SELECT kind, 'repeated_key' AS defect FROM flagged WHERE repeated_key
    UNION ALL SELECT kind, 'no_title' FROM flagged WHERE no_title
    UNION ALL SELECT kind, 'no_venue' FROM flagged WHERE no_venue
    UNION ALL SELECT kind, 'no_year' FROM flagged WHERE no_year
    UNION ALL SELECT kind, 'bad_year' FROM flagged WHERE bad_year
    UNION ALL SELECT kind, 'many_values' FROM flagged WHERE many_values
    UNION ALL SELECT kind, 'no_author' FROM flagged WHERE no_author)
GROUP BY kind, defect"""
