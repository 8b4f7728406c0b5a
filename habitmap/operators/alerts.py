"""Alert triage reports built from the output of `scoring.score`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmap.functions.dates import week_start
from habitmap.functions.vectors import squared_differences
from habitmap.operators.centers import Centers
from habitmap.operators.departments import with_department
from habitmap.operators.neighbours import nearest_neighbours
from habitmap.operators.scoring import ANOMALY, LOW_DENSITY, exceeds_threshold
from habitmap.operators.skew import broadcast_if_small


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """Return rows whose distance exceeds their threshold, with the difference as `excess`."""
    anomalies = scored.filter(exceeds_threshold())
    return anomalies.withColumn("excess", F.col("dist") - F.col("threshold"))


def top_anomalies_per_day(
    anomalies: DataFrame, centers: Centers, top_n: int
) -> DataFrame:
    """Return each date's `top_n` anomalies, with the slot contributing most to the distance.

    Takes the output of `filter_anomalies` and ranks it by `excess`.
    """
    # Spark turns this rank filter into a per-task limit, so a busy day is not shuffled in full.
    rank_window = Window.partitionBy("login_date").orderBy(
        F.desc("excess"), "vector_id"
    )
    return (
        anomalies.filter(F.col("login_date").isNotNull())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .withColumn("gaps", squared_differences(F.col("features"), centers.vector()))
        .select(
            "login_date",
            "position",
            "vector_id",
            "account_id",
            "center_id",
            "excess",
            F.array_position("gaps", F.array_max("gaps")).cast("int").alias("top_slot"),
            (F.array_max("gaps") / F.col("dist")).alias("slot_share"),
        )
    )


def merge_into_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge `filter_anomalies` output into one row per account and run of consecutive dates."""
    daily_anomalies = (
        anomalies.dropna(subset=["account_id", "login_date"])
        .groupBy("account_id", "login_date")
        .agg(F.count("*").alias("anomalies"), F.max("excess").alias("excess"))
    )
    # Gaps and islands: date minus rank is constant within a run of consecutive dates.
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy("login_date"))
    return (
        daily_anomalies.withColumn("run", F.unix_date("login_date") - rank)
        .groupBy("account_id", "run")
        .agg(
            F.min("login_date").alias("first_date"),
            F.max("login_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("anomalies").alias("anomalies"),
            F.max("excess").alias("max_excess"),
        )
        .drop("run")
    )


def compute_department_rates(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute alert counts, anomaly rate and flagged account count per department and week."""
    per_account = (
        scored.filter(F.col("login_date").isNotNull())
        .groupBy("account_id", week_start(F.col("login_date")).alias("week_start"))
        .agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("status") == LOW_DENSITY).alias("low_density"),
            F.count_if(F.col("status") == ANOMALY).alias("anomalies"),
        )
    )
    is_flagged = F.col("account_id").isNotNull() & (F.col("anomalies") > 0)
    return (
        with_department(per_account, accounts)
        .groupBy("department", "week_start")
        .agg(
            F.sum("scored").alias("scored"),
            F.sum("low_density").alias("low_density"),
            F.sum("anomalies").alias("anomalies"),
            (F.sum("anomalies") / F.sum("scored")).alias("anomaly_rate"),
            F.count_if(is_flagged).alias("flagged_accounts"),
        )
    )


def find_similar_days(
    alerts: DataFrame, history: DataFrame, top_n: int, slack: float = 1
) -> DataFrame:
    """Return the `top_n` most similar historical days, ranked, for each distinct alert vector."""
    knn_inputs = (
        df.selectExpr("vector_id AS id", "features") for df in (alerts, history)
    )
    neighbours = broadcast_if_small(nearest_neighbours(*knn_inputs, top_n, slack))
    return history.join(
        neighbours, F.col("vector_id") == F.col("neighbour_id")
    ).selectExpr(
        "id AS vector_id",
        "position",
        "neighbour_id AS precedent_id",
        "account_id AS precedent_account_id",
        "login_date AS precedent_date",
        "dist",
    )
