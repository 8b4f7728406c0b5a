"""Score streaming records and retrain the full model when drift is detected."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from habitmap.errors import FitError
from habitmap.frames import cached
from habitmap.functions.dates import utc_date
from habitmap.operators.scoring import NORMAL
from habitmap.operators.skew import without_copies
from habitmap.plans.history import apply_arrivals
from habitmap.plans.model import ProfileModel
from habitmap.plans.scoring_jobs import SCORING_COLUMNS
from habitmap.plans.training import train
from habitmap.schemas import ARRIVAL_SCHEMA
from habitmap.sources.incremental import BatchAppendTable
from habitmap.streaming.runner import limit_state_stores, start_foreach_batch
from habitmap.streaming.snapshots import SnapshotStore

_SCORED_SCHEMA = (
    f"{ARRIVAL_SCHEMA}, scores array<double>, prediction int, center array<double>, dist double, "
    "threshold double, status string, model_version int"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftPolicy:
    """Drift detection thresholds and retraining settings.

    Attributes:
        min_rows: number of complete records to accumulate across batches before checking for
            drift. A model trained on fewer rows is rejected.
        distance_ratio: report drift if the records' mean distance to their centres exceeds this
            multiple of the training mean. Each distance is capped at its threshold.
        outside_share: also report drift if more than this fraction of any feature's values is
            outside its fences. Outliers are imputed with the median, so distances would never
            reveal them. Features with an IQR of 0 are skipped, as the model ignores them anyway.
        recent_days: length of the retraining lookback window, in login dates.
        exclude_alerts: exclude records flagged by the current model from training. A cluster's
            threshold exceeds its maximum distance, so training on them would stop similar records
            from alerting. The trade-off is that the model cannot adapt to a shift that makes most
            records alert.
        threshold_growth: record a warning if retraining raises the mean threshold by more than
            this factor, since the new model is less sensitive.
    """

    min_rows: int = 200
    distance_ratio: float = 1.25
    outside_share: float = 0.25
    recent_days: int = 28
    exclude_alerts: bool = False
    threshold_growth: float = 1.1


@dataclass(frozen=True)
class DriftStats:
    """Running totals over the complete records scored since the last drift check."""

    rows: int
    distance: float
    outside: list[int]

    def __add__(self, other: DriftStats) -> DriftStats:
        outlier_counts = [
            left + right for left, right in zip(self.outside, other.outside)
        ]
        return DriftStats(
            self.rows + other.rows, self.distance + other.distance, outlier_counts
        )

    def signs_of_drift(self, model: ProfileModel, policy: DriftPolicy) -> list[str]:
        training_distance = sum(
            cluster["mean"] * cluster["density"] for cluster in model.clusters.stats
        )
        baseline_mean = training_distance / model.components.n
        observed_mean = self.distance / self.rows
        reasons = [
            f"{count / self.rows:.0%} of {fence.feature} is outside its fences"
            for fence, count in zip(model.fences, self.outside)
            if fence.q1 < fence.q3 and count > policy.outside_share * self.rows
        ]
        if observed_mean > policy.distance_ratio * baseline_mean:
            reasons.append(
                f"the mean distance is {observed_mean:.4g}, up from {baseline_mean:.4g}"
            )
        return reasons


def start_retraining(
    arrivals: DataFrame,
    history: DataFrame,
    model_path: str,
    output: str,
    interval: str | None = None,
    policy: DriftPolicy = DriftPolicy(),
) -> StreamingQuery:
    """Deduplicate and score deliveries, starting with the model at `model_path` as version 0.

    When drift is detected, a new version is trained on recent `history` and arrivals and is used
    from the next batch. The `decisions` folder records each batch's drift reasons under `drift`.
    Its `retraining` entry holds the used and excluded row counts, any rejection reason, and a
    comparison of the old and new models.
    """
    spark = arrivals.sparkSession
    decision_store = SnapshotStore(spark, f"{output}/decisions")
    scored_table = _scored_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = decision_store.before(batch_id) or {
            "version": 0,
            "model": model_path,
            "evidence": None,
        }
        state |= {"drift": None, "retraining": None}
        model = ProfileModel.load(spark, state["model"])
        scored_df = model.score(batch_df).withColumn(
            "model_version", F.lit(state["version"])
        )
        drift_stats, batch_date = _compute_drift_stats(
            scored_table.write(batch_id, scored_df), model
        )
        if state["evidence"]:
            drift_stats += DriftStats(**state["evidence"])
        if drift_stats.rows < policy.min_rows or batch_date is None:
            decision_store.save(batch_id, state | {"evidence": asdict(drift_stats)})
            return

        state |= {"evidence": None, "drift": drift_stats.signs_of_drift(model, policy)}
        if state["drift"]:
            cutoff_date = batch_date - timedelta(days=policy.recent_days)
            recent = get_recent_records(
                history, scored_table.read(batch_id + 1), model.features, cutoff_date
            )
            with cached(recent):
                new_model, state["retraining"] = _retrain(model, recent, policy)
            if new_model:
                version = state["version"] + 1
                state |= {
                    "version": version,
                    "model": f"{output}/models/version-{version}.json",
                }
                new_model.save(spark, state["model"])
        decision_store.save(batch_id, state)

    with limit_state_stores(spark):
        return start_foreach_batch(
            without_copies(arrivals, "delivery_id"), process_batch, output, interval
        )


def read_scored_records(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per delivery, with the `model_version` that scored it."""
    scored_df = _scored_table(spark, output).read()
    return scored_df.select(
        "delivery_id", "record_id", "sent_at", "model_version", *SCORING_COLUMNS
    )


def _scored_table(spark: SparkSession, output: str) -> BatchAppendTable:
    return BatchAppendTable(spark, f"{output}/scored", _SCORED_SCHEMA)


def _compute_drift_stats(
    scored_df: DataFrame, model: ProfileModel
) -> tuple[DriftStats, date | None]:
    """Return a batch's drift stats and its median sent date, which is robust to bad timestamps."""
    totals = scored_df.filter(F.col("dist").isNotNull()).agg(
        F.count("*"),
        F.zeroifnull(F.sum(F.least("dist", "threshold"))),
        F.array(*[F.expr(f"count_if({fence.outside})") for fence in model.fences]),
        F.percentile_approx(utc_date(F.col("sent_at")), 0.5, 100),
    )
    *stats, batch_date = totals.first()
    return DriftStats(*stats), batch_date


def get_recent_records(
    history: DataFrame, arrived: DataFrame, features: list[str], cutoff_date: date
) -> DataFrame:
    """Return records with a login date after `cutoff_date`, with corrections applied."""
    columns = ["record_id", "login_date", *features]
    is_recent = F.col("login_date") > cutoff_date
    next_midnight = datetime.combine(cutoff_date + timedelta(days=1), time(), UTC)
    deliveries = arrived.filter(F.col("sent_at") >= next_midnight)
    records = apply_arrivals(
        history.filter(is_recent).select(columns),
        deliveries.select(*columns, "sent_at", "delivery_id"),
    )
    return records.filter(is_recent)


def _retrain(
    model: ProfileModel, recent: DataFrame, policy: DriftPolicy
) -> tuple[ProfileModel | None, dict]:
    """Retrain on `recent` with the same settings; return the model (None on failure) and report."""
    old_stats = _compute_alert_stats(model, recent)
    training_df = recent
    report = {
        "old": old_stats,
        "left_out": 0,
        "refused": None,
        "new": None,
        "warning": None,
    }
    if policy.exclude_alerts:
        training_df = (
            model.score(recent).filter(F.col("status") == NORMAL).select(recent["*"])
        )
        report["left_out"] = old_stats["alerts"]
    try:
        new_model = train(training_df, ["record_id"], model.features, model.settings)
        if new_model.components.n < policy.min_rows:
            raise FitError(
                f"{new_model.components.n} usable rows are fewer than {policy.min_rows}"
            )
    except FitError as error:
        log.warning("keeping the current model, since retraining failed: %s", error)
        return None, report | {"refused": str(error)}

    new_stats = report["new"] = _compute_alert_stats(new_model, recent)
    if new_stats["threshold"] > policy.threshold_growth * old_stats["threshold"]:
        report["warning"] = (
            f"the mean threshold grew from {old_stats['threshold']:.4g} to {new_stats['threshold']:.4g}; "
            f"{new_stats['alerts']} of {new_stats['rows']} recent records alert, where {old_stats['alerts']} did"
        )
        log.warning(report["warning"])
    return new_model, report


def _compute_alert_stats(model: ProfileModel, records: DataFrame) -> dict:
    """Return the row count, alert count and mean threshold of the complete records."""
    totals = (
        model.score(records)
        .filter("dist IS NOT NULL")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("status") != NORMAL).alias("alerts"),
            F.zeroifnull(F.avg("threshold")).alias("threshold"),
        )
    )
    return totals.first().asDict()
