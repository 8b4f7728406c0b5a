"""Resumable job that labels each record of the typed history with its cluster."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType

from habitmap.frames import require_columns
from habitmap.operators.fences import zero_iqr_features
from habitmap.operators.missing import missing_feature_names, is_complete
from habitmap.plans.model import DEFAULT_SETTINGS, ProfileModel, ProfileSettings
from habitmap.plans.stages import StageCache
from habitmap.plans.training import model_path, train
from habitmap.schemas import MEASURES
from habitmap.sources.tables import write_table
from habitmap.storage import write_json

KEY_TYPES = {
    "record_id": IntegralType,
    "account_id": IntegralType,
    "login_date": DateType,
}


def label_activity(
    activity: DataFrame,
    output: str,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = MEASURES,
) -> DataFrame:
    """Train on the complete records and return them with their cluster and distance.

    Writes the `labelled`, `profile` and `quarantine` tables, `model.json` and `report.json` under
    `output`. A restart with the same rows and settings skips completed stages.
    """
    spark = activity.sparkSession
    require_columns(activity, KEY_TYPES | dict.fromkeys(features, NumericType))
    records = activity.select(*KEY_TYPES, *features)
    stages = StageCache(f"{output}/stages", records, settings)

    def write_once(name: str, df: DataFrame) -> int:
        return stages.run(name, lambda: write_table(df, f"{output}/{name}").count())

    incomplete = records.filter(~is_complete(features)).withColumn(
        "gaps", missing_feature_names(features)
    )
    row_counts = {"quarantined": write_once("quarantine", incomplete)}

    complete = records.filter(is_complete(features))
    model = train(complete, ["record_id"], features, settings, stages.run)
    is_dense = F.col("threshold").isNotNull().alias("dense")
    labelled = model.score(complete).select(
        *KEY_TYPES, "scores", "prediction", "center", "dist", is_dense
    )
    row_counts["labelled"] = write_once("labelled", labelled)

    write_table(model.profile(spark), f"{output}/profile")
    model.save(spark, model_path(output))
    write_json(spark, f"{output}/report.json", _build_report(model, row_counts))
    return spark.read.schema(labelled.schema).parquet(f"{output}/labelled")


def _build_report(model: ProfileModel, row_counts: dict[str, int]) -> dict:
    return {
        "rows": {"read": sum(row_counts.values())} | row_counts,
        "settings": asdict(model.settings),
        "fences": [asdict(fence) for fence in model.fences],
        "zero_iqr": zero_iqr_features(model.fences),
        "variance_shares": model.components.ratios,
        "kept_components": model.components.kept,
        "silhouette_by_k": dict(zip(model.clusters.ks, model.clusters.silhouettes)),
        "k": model.clusters.k,
    }
