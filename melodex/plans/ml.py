"""Listener models trained with Spark ML on per-user aggregates.

* ``predict_paid_upgrade``: logistic regression over a user's behaviour
  while on the free level, labelled by whether the log shows them moving
  from free to paid; scores users whose latest level is free.
* ``user_taste_clusters``: implicit-feedback ALS on (user, artist, plays)
  gives each user a short taste vector; k-means groups those vectors.
* ``recommend_songs_for_users``: the songs most played inside a user's
  taste cluster that the user has not played yet.

Features are built with grouped aggregations (partial aggregation before
the shuffle), and both estimators train distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.functions.timeparts import MS_PER_DAY
from melodex.operators.relational import assign_surrogate_key, filter_not_null, latest_per_key
from melodex.plans.quality import level_changes
from melodex.session import checkpoint_dir, stored

# Pages whose visit counts describe a free listener's engagement. The
# upgrade submission itself is left out, as it is the outcome being predicted.
ENGAGEMENT_PAGES = {
    "plays": "NextSong",
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend",
    "adverts": "Roll Advert",
    "upgrade_views": "Upgrade",
    "help_views": "Help",
    "errors": "Error",
    "home_views": "Home",
}
UPGRADE_HORIZON_DAYS = 30
FEATURES = [*ENGAGEMENT_PAGES, "sessions", "active_days", "tenure_days"]


def newest_event(events: DataFrame) -> int:
    """The latest event time in the log, 0 for an empty one."""
    return events.agg(F.max("ts")).first()[0] or 0


def free_listener_features(events: DataFrame, until: int) -> DataFrame:
    """Engagement up to ``until``, while on the free level, of each user who is on it then; later rows play no part."""
    known = filter_not_null(events, ["user_id", "ts", "level"]).where(F.col("ts") <= until)
    latest = latest_per_key(known.select("user_id", "ts", "level"), ["user_id"], "ts")
    free_then = latest.groupBy("user_id").agg(F.max(F.col("level") == "paid").alias("_paid")).where(~F.col("_paid"))
    counts = [F.count_if(F.col("page") == page).cast("double").alias(name) for name, page in ENGAGEMENT_PAGES.items()]
    day = F.floor(F.col("ts") / F.lit(MS_PER_DAY))
    features = known.where(F.col("level") == "free").groupBy("user_id").agg(
        *counts,
        F.count_distinct("session_id").cast("double").alias("sessions"),
        F.count_distinct(day).cast("double").alias("active_days"),
        ((F.lit(until) - F.min("registration")) / F.lit(MS_PER_DAY)).cast("double").alias("tenure_days"),
    )
    return features.join(free_then.select("user_id"), "user_id", "left_semi").na.fill(0.0, subset=FEATURES)


def upgrade_labels(events: DataFrame, after: int) -> DataFrame:
    """(user_id, label): 1.0 when the log shows a change from free to paid later than ``after``."""
    ups = level_changes(events).where((F.col("from_level") == "free") & (F.col("to_level") == "paid") & (F.col("ts") > after))
    return ups.select("user_id").distinct().withColumn("label", F.lit(1.0))


def upgrade_training_set(events: DataFrame, horizon_days: int = UPGRADE_HORIZON_DAYS) -> DataFrame:
    """Free users as they were ``horizon_days`` before the newest event, and whether they have upgraded since."""
    cutoff = newest_event(events) - horizon_days * MS_PER_DAY
    features = free_listener_features(events, cutoff)
    return features.join(upgrade_labels(events, cutoff), "user_id", "left").na.fill(0.0, subset=["label"])


def fit_upgrade_model(training: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training)


def held_out_auc(events: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on users held out from training."""
    data = upgrade_training_set(events)
    train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = fit_upgrade_model(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def predict_paid_upgrade(events: DataFrame) -> DataFrame:
    """(user_id, upgrade_probability) for users whose latest level is free.

    The probability is that of an upgrade within the next 30 days. The model
    learns it from users as they were 30 days ago and what they did since.
    """
    model = fit_upgrade_model(upgrade_training_set(events))
    scored = model.transform(free_listener_features(events, newest_event(events)))
    return scored.select("user_id", vector_to_array("probability")[1].alias("upgrade_probability"))


def user_artist_plays(songplays: DataFrame) -> DataFrame:
    """(user_id, artist_id, plays) from the fact table."""
    return songplays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))


def user_taste_clusters(
    songplays: DataFrame, clusters: int = 8, rank: int = 8, seed: int = 42
) -> DataFrame:
    """(user_id, cluster): k-means over implicit-feedback ALS user factors."""
    checkpoint_dir(songplays.sparkSession)
    plays = stored(user_artist_plays(songplays), "user_artist_plays")
    artists = assign_surrogate_key(plays.select("artist_id").distinct(), "artist_index", ["artist_id"])
    ratings = plays.join(artists, "artist_id").select(
        "user_id", F.col("artist_index").cast("int").alias("artist_index"), "plays"
    )
    als = ALS(
        userCol="user_id",
        itemCol="artist_index",
        ratingCol="plays",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=1.0,
        seed=seed,
        checkpointInterval=5,
    )
    factors = als.fit(ratings).userFactors.select(
        F.col("id").alias("user_id"), array_to_vector("features").alias("features")
    )
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(factors)
    return model.transform(factors).select("user_id", F.col("cluster").cast("int").alias("cluster"))


def cluster_song_ranking(songplays: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster, song_id, score, rank): songs ranked 1, 2, ... by plays of the cluster's users.

    Ties in score go to the smaller song_id. Ranks come from one
    distributed sort (dense ids minus each cluster's first id), so no task
    holds a whole cluster.
    """
    plays = songplays.join(clusters, "user_id").groupBy("cluster", "song_id").agg(
        F.count(F.lit(1)).alias("score")
    )
    ordered = plays.select("cluster", (-F.col("score")).alias("_neg"), "song_id", "score")
    ids = assign_surrogate_key(ordered, "_pos", ["cluster", "_neg", "song_id"])
    first = ids.groupBy("cluster").agg(F.min("_pos").alias("_first"))
    return ids.join(F.broadcast(first), "cluster").select(
        "cluster", "song_id", "score", (F.col("_pos") - F.col("_first") + 1).alias("rank")
    )


def recommend_songs(songplays: DataFrame, clusters: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, song_id, rec_rank, score): the ``k`` best-ranked songs of the user's taste
    cluster that the user has not played.

    A user needs only the first ``k + j`` ranks of their cluster, where ``j``
    counts their played songs inside that prefix: with played ranks
    p_1 < p_2 < ... , ``j`` is the number of i with p_i - i < k. Those ranks
    are generated per user and joined on (cluster, rank), so the work is
    linear in users plus fact rows; no user is paired with every song.
    """
    ranking = cluster_song_ranking(songplays, clusters)
    played = songplays.select("user_id", "song_id").distinct().join(clusters, "user_id")
    played_ranks = played.join(ranking.select("cluster", "song_id", "rank"), ["cluster", "song_id"])
    order = Window.partitionBy("user_id").orderBy("rank")
    before = played_ranks.withColumn("_i", F.row_number().over(order))
    inside = before.where(F.col("rank") - F.col("_i") < k).groupBy("user_id").agg(F.count(F.lit(1)).alias("_j"))
    sizes = ranking.groupBy("cluster").agg(F.max("rank").alias("_songs"))
    reach = (
        clusters.join(inside, "user_id", "left")
        .join(F.broadcast(sizes), "cluster")
        .select(
            "user_id",
            "cluster",
            F.least(F.lit(k) + F.coalesce(F.col("_j"), F.lit(0)), F.col("_songs")).alias("_reach"),
        )
    )
    wanted = reach.select("user_id", "cluster", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_reach").cast("bigint"))).alias("rank"))
    candidates = wanted.join(ranking, ["cluster", "rank"]).join(
        played.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti"
    )
    picks = candidates.withColumn("rec_rank", F.row_number().over(Window.partitionBy("user_id").orderBy("rank")))
    return picks.where(F.col("rec_rank") <= k).select(
        "user_id", "song_id", F.col("rec_rank").cast("int").alias("rec_rank"), "score"
    )


def recommend_songs_for_users(songplays: DataFrame, k: int = 10, clusters: int = 8) -> DataFrame:
    """Ten unplayed songs per user, ranked by plays among listeners of similar taste."""
    groups = user_taste_clusters(songplays, clusters=clusters)
    return recommend_songs(songplays, groups, k)
