"""Exports of the typed history for downstream systems. Rerunning an export overwrites it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.functions.numbers import named
from habitmap.operators.fences import fit_fences, replace_outliers, zero_iqr_features
from habitmap.operators.pca import fit_components
from habitmap.plans.training import cleaned_vectors
from habitmap.schemas import MEASURES
from habitmap.sources.cells import MEASURE_QUALIFIERS, to_integer_cells
from habitmap.sources.tables import read_csv, write_csv, write_table
from habitmap.storage import write_json


def export_cleaned(
    activity: DataFrame,
    output: str,
    keys: Sequence[str] = ("record_id", "account_id", "login_date"),
    features: Sequence[str] = MEASURES,
) -> DataFrame:
    """Write and return the `cleaned` table, with outliers replaced by medians.

    `report.json` lists the features with an IQR of 0, which become constant after cleaning.
    """
    fences = fit_fences(activity, features)
    cleaned = replace_outliers(activity, fences).select(
        *map(named, [*keys, *features]), "replaced"
    )
    report = {"zero_iqr": zero_iqr_features(fences)}
    write_json(activity.sparkSession, f"{output}/report.json", report)
    return write_table(cleaned, f"{output}/cleaned")


def export_scores(
    activity: DataFrame,
    output: str,
    keys: Sequence[str] = ("record_id", "login_date"),
    features: Sequence[str] = MEASURES,
) -> DataFrame:
    """Write the PCA scores of complete rows to the `scores` CSV directory and read them back."""
    vectors = cleaned_vectors(activity, features)
    components = fit_components(vectors)
    scores = components.project(vectors).select(*keys, *components.score_columns())
    write_csv(scores, f"{output}/scores")
    exported = read_csv(activity.sparkSession, f"{output}/scores", scores.schema)
    return exported.select(*keys, F.array(*components.score_names).alias("scores"))


def export_cells(activity: DataFrame, output: str) -> DataFrame:
    """Write and return the `cells` table, with measures as integer cells for bulk loading."""
    cells = to_integer_cells(activity, "record_id", MEASURE_QUALIFIERS)
    return write_table(cells, f"{output}/cells")
