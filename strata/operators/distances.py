"""Steps between entities that share items, such as authors who share papers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.lineage import reliable_checkpoint
from strata.session import new_run_dir


def distances_from(members: DataFrame, item: str, entity: str, start: str) -> DataFrame:
    """(entity, distance): every entity reachable from ``start``, with the fewest steps to it.

    One step leads to any entity with a common item. Each round goes from the entities found
    last to their items, and from these to their members, so an item with n members costs n
    rows and not n * n pairs. The entities found at each distance are written to a folder of
    their own, which the next round reads: plans stay short, and a lost executor costs no
    earlier round. An unknown ``start`` gives no rows.
    """
    spark = members.sparkSession
    members = reliable_checkpoint(members.select(item, entity).distinct())
    folder = new_run_dir(spark, "distances")
    found = members.where(F.col(entity) == start).select(entity).distinct()
    distance = 0
    while True:
        path = f"{folder}/distance={distance}"
        found.write.parquet(path)
        last = spark.read.schema(found.schema).parquet(path)
        reached = spark.read.schema(f"`{entity}` string, distance int").parquet(folder)
        if last.isEmpty():
            return reached
        items = members.join(last, entity, "left_semi").select(item).distinct()
        near = members.join(items, item, "left_semi").select(entity).distinct()
        found = near.join(reached, entity, "left_anti")
        distance += 1
