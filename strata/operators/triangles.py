"""Triangle listing over three binary relations, without all-pairs blow-up.

Questions such as "does a bar this drinker visits serve a beer they like?"
ask, for each visit (drinker, bar), whether some beer closes the triangle
visit(drinker, bar), likes(drinker, beer), serves(bar, beer). Joining
likes to serves on beer first would pair every liker of a popular beer with
every bar serving it; joining visits to likes on drinker first would pair
every visit of a heavy drinker with every beer they like.

Instead each visit is expanded from its cheaper end: through the drinker's
liked beers when the drinker likes fewer beers than the bar serves, and
through the bar's beers otherwise, then checked against the third relation
with an equi-semi-join. The work is the sum over visits of the smaller of
the two degrees, which stays within O(N^1.5) however the data is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangles(r: DataFrame, s: DataFrame, t: DataFrame, x: str, y: str, z: str) -> DataFrame:
    """Distinct (x, y, z) with (x, y) in ``r``, (x, z) in ``s`` and (y, z) in ``t``.

    ``r`` has columns x, y; ``s`` has x, z; ``t`` has y, z. Inputs may hold
    repeated rows; rows with a NULL in any column never take part.
    """
    r = r.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()).distinct()
    s = s.select(x, z).where(F.col(x).isNotNull() & F.col(z).isNotNull()).distinct()
    t = t.select(y, z).where(F.col(y).isNotNull() & F.col(z).isNotNull()).distinct()

    deg_s = s.groupBy(x).agg(F.count(F.lit(1)).alias("_ds"))
    deg_t = t.groupBy(y).agg(F.count(F.lit(1)).alias("_dt"))
    # Inner joins drop edges whose ends have no partner: they close no triangle.
    rd = r.join(deg_s, x).join(deg_t, y)

    via_s = (rd.where(F.col("_ds") <= F.col("_dt")).select(x, y)
             .join(s, x)
             .join(t, [y, z], "left_semi"))
    via_t = (rd.where(F.col("_ds") > F.col("_dt")).select(x, y)
             .join(t, y)
             .join(s, [x, z], "left_semi"))
    return via_s.select(x, y, z).unionByName(via_t.select(x, y, z))
