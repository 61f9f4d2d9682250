"""Co-listening graph of artists: connected components and a damped random-walk score.

Two artists are linked when one session played both. Listing those pairs
would square every session's artist count, so both algorithms work on the
bipartite (session, artist) membership table instead: a value flows from
artists to sessions with one aggregation and back with another.

Iterations checkpoint their small per-artist state to keep the plan lineage
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.operators.components import connected_components
from melodex.operators.relational import assign_surrogate_key
from melodex.session import checkpoint_dir, stored, unique_name


def session_artists(songplays: DataFrame) -> DataFrame:
    """Distinct (session_id, artist_id) memberships of the fact table."""
    return songplays.where(F.col("session_id").isNotNull() & F.col("artist_id").isNotNull()).select(
        "session_id", "artist_id"
    ).distinct()


def artist_components(songplays: DataFrame) -> DataFrame:
    """(artist_id, component): the smallest artist_id of each connected component.

    Each artist of a session is linked to the session's smallest artist, which
    connects the same artists as linking all pairs would.
    """
    edges = stored(session_artists(songplays), "session_artists")
    smallest = edges.groupBy("session_id").agg(F.min("artist_id").alias("hub"))
    groups = connected_components(edges.join(smallest, "session_id"), "artist_id", "hub")
    return (
        edges.select("artist_id")
        .distinct()
        .join(groups, F.col("artist_id") == F.col("node"), "left")
        .select("artist_id", F.coalesce("component", "artist_id").alias("component"))
    )


def _dealt(df: DataFrame, table: str, key: str) -> DataFrame:
    """Store ``df`` as the new, bucketed ``table``, so that joins on ``key`` leave its rows where they are."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key)
    rows.option("path", f"{checkpoint_dir(spark)}/{table}").saveAsTable(table)
    return spark.table(table)


def artist_rank(songplays: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(artist_id, score): damped random-walk centrality on the weighted co-listening graph.

    w(a, b) is the number of sessions holding both artists, W(b) the sum of
    b's weights. With x = score / W the scores solve the linear equations
    W(a) x(a) - damping * (sum over b of w(a, b) x(b)) = c, where c is the
    score of an artist without links. Links are mutual, so the equations are
    symmetric and conjugate gradients solve them in about half the rounds of
    the random walk itself. The sum over b is that of the totals of a's
    sessions, less x(a) for each of them.

    Iteration stops when no equation is off by more than ``tolerance`` * c,
    which bounds the relative error of every score by ``tolerance``.
    Memberships stay where they are; a round shuffles sums only.
    """
    spark = songplays.sparkSession
    edges = stored(session_artists(songplays), "session_artists")
    artists = assign_surrogate_key(edges.select("artist_id").distinct(), "artist", ["artist_id"])
    artists = stored(artists, "artists")
    n = artists.count()
    if n == 0:
        return spark.createDataFrame([], "artist_id string, score double")
    # Sessions with one artist link nobody.
    sizes = edges.groupBy("session_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    member = edges.join(sizes, "session_id").join(artists, "artist_id").select("session_id", "artist", "others")
    tables = unique_name("artist_sessions"), unique_name("session_members")
    by_artist = _dealt(member, tables[0], "artist")
    by_session = _dealt(by_artist.select("session_id", "artist"), tables[1], "session_id")
    linked = by_artist.groupBy("artist").agg(F.sum("others").cast("double").alias("w"), F.count(F.lit(1)).alias("k"))
    linked = linked.checkpoint(eager=True)
    alone = (1.0 - damping) / (n - damping * (n - linked.count()))
    # x: solution so far, r: what each equation is off by, p: direction of the next step.
    state = linked.select("*", F.lit(0.0).alias("x"), F.lit(alone).alias("r"), (F.lit(alone) / F.col("w")).alias("p"))
    off, size = state.agg(F.max(F.abs("r")), F.sum(F.col("r") * F.col("r") / F.col("w"))).first()
    while off is not None and off > tolerance * alone:
        totals = by_artist.join(state.select("artist", "p"), "artist").groupBy("session_id").agg(F.sum("p").alias("total"))
        sums = by_session.join(totals, "session_id").groupBy("artist").agg(F.sum("total").alias("total"))
        q = F.col("w") * F.col("p") - F.lit(damping) * (F.col("total") - F.col("k") * F.col("p"))
        state = state.join(sums, "artist").withColumn("q", q).drop("total").checkpoint(eager=True)
        step = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before = size
        off, size = state.agg(F.max(F.abs("r")), F.sum(F.col("r") * F.col("r") / F.col("w"))).first()
        state = state.withColumn("p", F.col("r") / F.col("w") + F.lit(size / before) * F.col("p"))
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    scores = artists.join(state.select("artist", (F.col("w") * F.col("x")).alias("score")), "artist", "left")
    return scores.select("artist_id", F.coalesce("score", F.lit(alone)).alias("score"))
