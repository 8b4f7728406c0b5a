"""Overlap between clusterings, and cluster drift over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmap.functions.dates import week_start
from habitmap.functions.vectors import mean_vector, squared_differences
from habitmap.operators.centers import Centers, assign
from habitmap.operators.features import union_sources


def compute_cluster_overlap(
    vectors: DataFrame, old_centers: Centers, new_centers: Centers
) -> DataFrame:
    """Compute overlap metrics for each pair of old and new clusters that share members."""
    old_assignments = assign(vectors, old_centers).select(
        "features", F.col("center_id").alias("old_id")
    )
    pairs = (
        assign(old_assignments, new_centers)
        .groupBy("old_id", F.col("center_id").alias("new_id"))
        .agg(F.count("*").alias("members"))
    )
    members = F.col("members")
    old_window = Window.partitionBy("old_id")
    old_size = F.sum(members).over(old_window)
    new_size = F.sum(members).over(Window.partitionBy("new_id"))
    return pairs.withColumns(
        {
            "old_share": members / old_size,
            "new_share": members / new_size,
            "jaccard": members / (old_size + new_size - members),
            "best_match": F.row_number().over(
                old_window.orderBy(members.desc(), "new_id")
            )
            == 1,
        }
    )


def compute_weekly_drift(
    recent: DataFrame, history: DataFrame, centers: Centers
) -> DataFrame:
    """Compare each cluster's weekly row share and mean vector with its historical baseline."""
    mean = mean_vector("features", centers.width)
    baseline = (
        history.groupBy("center_id")
        .agg(F.count("*").alias("members"), mean.alias("mean"))
        .transform(_with_cluster_shares, [], centers)
        .select(
            "center_id",
            F.col("share").alias("history_share"),
            F.col("mean").alias("usual"),
        )
    )
    weekly = (
        recent.filter(F.col("login_date").isNotNull())
        .groupBy(week_start(F.col("login_date")).alias("week_start"), "center_id")
        .agg(F.count("*").alias("members"), mean.alias("mean"))
        .transform(_with_cluster_shares, ["week_start"], centers)
    )
    squared_diffs = squared_differences(F.col("mean"), F.col("usual"))
    shift = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return weekly.join(F.broadcast(baseline), "center_id", "left").select(
        "week_start",
        "center_id",
        "members",
        "share",
        "history_share",
        shift.alias("mean_shift"),
    )


def compute_habit_shifts(
    recent: DataFrame, history: DataFrame, min_vectors: int
) -> DataFrame:
    """Measure the change in each account's cluster distribution.

    Only accounts with at least `min_vectors` assigned rows in both periods are included.

    An account that moves from days to nights exceeds no threshold, since nights are normal for
    others. `shift` is the total variation distance: the share of recent vectors that would have to
    change cluster to restore the historical distribution. `unfamiliar` counts recent vectors in
    clusters where the account has no history.
    """
    keys = ["account_id", "center_id"]
    old_count, new_count = F.col("old"), F.col("new")
    account_window = Window.partitionBy("account_id")
    sources = {"history": history.select(keys), "recent": recent.select(keys)}
    counts = (
        union_sources(sources)
        .filter(F.col("account_id").isNotNull())
        .groupBy(keys)
        .agg(
            F.count_if(F.col("source") == "history").alias("old"),
            F.count_if(F.col("source") == "recent").alias("new"),
        )
        .withColumn("history_vectors", F.sum(old_count).over(account_window))
        .withColumn("recent_vectors", F.sum(new_count).over(account_window))
    )
    share_diff = F.abs(
        new_count / F.col("recent_vectors") - old_count / F.col("history_vectors")
    )
    return (
        counts.filter(
            F.least("history_vectors", "recent_vectors") >= max(min_vectors, 1)
        )
        .groupBy("account_id", "history_vectors", "recent_vectors")
        .agg(
            (F.sum(share_diff) / 2).alias("shift"),
            F.sum(F.when(old_count == 0, new_count).otherwise(0)).alias("unfamiliar"),
            F.min_by("center_id", F.struct(-old_count, "center_id")).alias(
                "usual_center_id"
            ),
            F.min_by("center_id", F.struct(-new_count, "center_id")).alias(
                "recent_center_id"
            ),
        )
    )


def _with_cluster_shares(
    clusters: DataFrame, period: list[str], centers: Centers
) -> DataFrame:
    """Return one row per centre and period with its share of rows, including empty clusters."""
    center_entries = F.collect_list(F.struct("center_id", F.struct("members", "mean")))
    cluster = F.try_element_at("clusters", F.col("center_id"))
    members = F.zeroifnull(cluster["members"])
    return (
        clusters.groupBy(*period)
        .agg(
            F.map_from_entries(center_entries).alias("clusters"),
            F.sum("members").alias("total"),
        )
        .withColumn("center_id", F.explode(F.expr(centers.id_sql)))
        .select(
            *period,
            "center_id",
            members.alias("members"),
            (members / F.col("total")).alias("share"),
            cluster["mean"].alias("mean"),
        )
    )
