"""Connected components of an edge table, in few rounds whatever the graph's diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component): the smallest node each linked node can reach, itself included.

    ``edges`` holds undirected links between values of one orderable type;
    repeated links, self links and links with a NULL end change nothing.
    Nodes without a link to another node do not appear. Each round links the
    larger neighbours of every node to its smallest neighbour, then the
    smaller ones likewise, which halves distances instead of walking them, so
    long chains settle in logarithmically many rounds. The work is joins and
    aggregations on the edge table; no component is gathered in one task.
    """
    checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy(F.col("src").alias("_src")).agg(F.min("dst").alias("_low"))
        larger = (
            both.join(low, F.col("src") == F.col("_src"))
            .where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "_low").alias("dst"))
            .distinct()
        )
        low = larger.groupBy(F.col("src").alias("_src")).agg(F.min("dst").alias("_low"))
        smaller = larger.join(low, F.col("src") == F.col("_src")).where(F.col("dst") != F.col("_low")).select(
            F.col("dst").alias("src"), F.col("_low").alias("dst")
        )
        stars = low.select(F.col("_src").alias("src"), F.col("_low").alias("dst"))
        links = smaller.unionByName(stars).distinct().checkpoint(eager=True)
        seen = links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.hash("dst", "src"))
        ).first()
        if seen == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        state = seen
