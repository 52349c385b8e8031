"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    links has columns a and b. In turn every id hands its larger and its smaller
    neighbours to the least of them, until each component is a star. The least
    neighbour is an aggregate and a join, so an id with very many links is no
    group that one task must hold.
    """
    stars = reliable_checkpoint(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
        handed = both.join(least, "a").where("b > a").selectExpr("b AS a", "root AS b").distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("root"))
        handed = handed.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        stars = reliable_checkpoint(handed.where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
