"""Reference SQL (DuckDB) for the preference questions.

Written the way relational algebra states them, with ``EXCEPT``, ``NOT
EXISTS`` and a doubly negated division, as an independent check of the
semi-join, triangle and count-based plans.
"""

BARS_FREQUENTED_SQL = "SELECT DISTINCT bar FROM frequents WHERE drinker = 'Ilse Varnholt'"

BAR_REGULARS_SQL = """
SELECT DISTINCT d.name, d.address FROM drinker d
WHERE EXISTS (SELECT 1 FROM frequents f WHERE f.drinker = d.name AND f.bar = 'Quiet Lantern'
              AND f.times_a_week > 1)"""

AFFORDABLE_BARS_SQL = """
SELECT DISTINCT s.bar FROM serves s
WHERE s.price < 2.75 AND s.beer IN (SELECT beer FROM likes WHERE drinker = 'Ilse Varnholt')"""

LIKES_ONE_NOT_OTHER_SQL = """
SELECT drinker FROM likes WHERE beer = 'Hollow Lager'
EXCEPT SELECT drinker FROM likes WHERE beer = 'Grey Ale'"""

PRICIEST_BARS_SQL = """
SELECT DISTINCT s.beer, s.bar FROM serves s
WHERE s.beer IN (SELECT beer FROM likes WHERE drinker = 'Ilse Varnholt') AND s.price IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM serves t WHERE t.beer = s.beer AND t.price > s.price)"""

CHEAPEST_OFFERS_SQL = """
SELECT DISTINCT bar, beer, price FROM serves
WHERE price = (SELECT min(price) FROM serves)"""

LOWEST_PRICE_TIERS_SQL = """
SELECT DISTINCT bar, beer, price FROM serves s
WHERE s.price IS NOT NULL
  AND (SELECT count(DISTINCT t.price) FROM serves t WHERE t.price < s.price) < 2"""

MISMATCHED_VISITS_SQL = """
SELECT DISTINCT f.drinker, f.bar FROM frequents f
WHERE f.drinker IN (SELECT name FROM drinker)
  AND NOT EXISTS (SELECT 1 FROM likes l JOIN serves s ON s.beer = l.beer
                  WHERE l.drinker = f.drinker AND s.bar = f.bar)"""

ONLY_SUITABLE_BARS_SQL = """
SELECT DISTINCT d.name AS drinker FROM drinker d
WHERE NOT EXISTS (
    SELECT 1 FROM frequents f WHERE f.drinker = d.name
      AND NOT EXISTS (SELECT 1 FROM likes l JOIN serves s ON s.beer = l.beer
                      WHERE l.drinker = f.drinker AND s.bar = f.bar))"""

EVERY_SUITABLE_BAR_SQL = """
SELECT DISTINCT d.name AS drinker FROM drinker d
WHERE NOT EXISTS (
    SELECT 1 FROM likes l JOIN serves s ON s.beer = l.beer
    WHERE l.drinker = d.name
      AND NOT EXISTS (SELECT 1 FROM frequents f WHERE f.drinker = d.name AND f.bar = s.bar))"""
