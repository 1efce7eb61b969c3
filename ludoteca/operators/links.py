"""Following id-to-id links (store redirects) to their end.

Walkers advance one link per round through an equi-join with the link table, so
the work per round is proportional to the walks still open, and no walk is ever
gathered into one task. Each round is stored in the shared checkpoint folder and read by
the next, so none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.session import checkpointed


def follow_links(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every id with a link: (appid, terminal_appid, hops).

    terminal_appid is the first id reached that has no link; if a walk revisits an id,
    terminal_appid is NULL and hops counts the links followed up to the repeat.
    `links` must hold at most one link per source id.
    """
    edges = checkpointed(links.select(F.col(src).alias("_from"), F.col(dst).alias("_to")))
    start = edges.select(F.col("_from").alias("appid"), F.col("_to").alias("cur"),
                         F.lit(1).alias("hops"), F.array("_from", "_to").alias("path"))
    finished = start.filter(F.col("appid") == F.col("cur")).select(
        "appid", F.lit(None).cast(edges.schema["_to"].dataType).alias("terminal_appid"),
        F.col("hops").cast("int"))
    walk = start.filter(F.col("appid") != F.col("cur"))
    while not walk.isEmpty():
        step = checkpointed(walk.join(edges, walk["cur"] == edges["_from"], "left"))
        ends = step.filter(F.col("_to").isNull()).select(
            "appid", F.col("cur").alias("terminal_appid"), F.col("hops").cast("int"))
        loops = step.filter(F.col("_to").isNotNull() & F.array_contains("path", F.col("_to"))) \
            .select("appid", F.lit(None).cast(edges.schema["_to"].dataType)
                    .alias("terminal_appid"), (F.col("hops") + 1).cast("int").alias("hops"))
        done = ends.unionByName(loops)
        finished = finished.unionByName(done)
        walk = step.filter(F.col("_to").isNotNull() & ~F.array_contains("path", F.col("_to"))) \
            .select("appid", F.col("_to").alias("cur"), (F.col("hops") + 1).alias("hops"),
                    F.concat("path", F.array("_to")).alias("path"))
    return finished
