"""Model explainability: per-cluster feature statistics and anomalies masked by cleaning."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitmap.functions.vectors import constant_array
from habitmap.operators.fences import cleaned_feature_vector, outlier_feature_names
from habitmap.operators.scoring import NORMAL
from habitmap.plans.model import ProfileModel


def describe_clusters(history: DataFrame, model: ProfileModel) -> DataFrame:
    """Summarize cleaned values per cluster and feature, and compare them with the training mean.

    Centres are in component space, which is hard for analysts to interpret. `standing` is the
    cluster's `mean` minus the `overall_mean`, in standard deviations of the feature.
    """
    index = F.col("index")
    cluster_size = F.col("members")
    cluster_stats = (
        model.score(history)
        .filter(F.col("prediction").isNotNull())
        .select(
            "prediction",
            F.posexplode(cleaned_feature_vector(model.fences)).alias("index", "value"),
        )
        .groupBy("prediction", "index")
        .agg(
            F.count("*").alias("members"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
        )
    )
    overall_mean = F.get(constant_array(model.components.mean), index)
    mean_diff = F.col("mean") - overall_mean
    feature_window = Window.partitionBy("index")
    sum_of_squares = F.sum(
        cluster_size * (F.col("deviation") ** 2 + mean_diff**2)
    ).over(feature_window)
    overall_stddev = F.sqrt(sum_of_squares / F.sum(cluster_size).over(feature_window))
    # Use a tolerance so that rounding error in a constant feature's mean is not taken for variance.
    has_variance = overall_stddev > F.abs(overall_mean) * 1e-9
    return cluster_stats.select(
        "prediction",
        F.get(F.lit(model.features), index).alias("feature"),
        "members",
        "mean",
        "deviation",
        overall_mean.alias("overall_mean"),
        F.when(has_variance, mean_diff / overall_stddev).alias("standing"),
    )


def masked_anomalies(records: DataFrame, key: str, model: ProfileModel) -> DataFrame:
    """Return the distinct records that score as normal only because their outliers were replaced.

    Replacing outliers with medians keeps spikes out of the profile, but also hides spikes in new
    records. The result includes each record's `outliers`, its `cleaned_dist`, and the
    `ProfileModel.score` columns computed without outlier replacement.
    """
    model.require_features(records)
    outlier_records = records.filter(
        " OR ".join(fence.outside for fence in model.fences)
    )
    normal_after_cleaning = (
        model.score(outlier_records)
        .filter(F.col("status") == NORMAL)
        .select(outlier_records["*"], F.col("dist").alias("cleaned_dist"))
        .dropDuplicates([key])
    )
    unbounded_fences = [
        replace(fence, lo=-math.inf, hi=math.inf) for fence in model.fences
    ]
    return (
        replace(model, fences=unbounded_fences)
        .score(normal_after_cleaning)
        .filter(F.col("status") != NORMAL)
        .withColumn("outliers", outlier_feature_names(model.fences))
    )
