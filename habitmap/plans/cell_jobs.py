"""Jobs that profile the cell store or export it as a wide table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap import limits
from habitmap.errors import EmptyInputError, MissingValuesError
from habitmap.frames import cached
from habitmap.plans.model import ProfileModel, ProfileSettings
from habitmap.plans.training import model_path, train
from habitmap.schemas import MEASURES
from habitmap.sources import cells as cell_store
from habitmap.sources.profile_cells import publish, with_published_names
from habitmap.sources.tables import write_csv, write_table

WIDE_COLUMNS = ["row_key", *MEASURES, "other_cells", "bad_cells"]

# Profiles in the store use Euclidean distance, and a sparse store always has missing cells.
CELL_SETTINGS = ProfileSettings(ks=range(2, 6), distance="euclidean", missing="median")


def export_wide(cells: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Pivot the ten measures by row key, write the `wide` table under `output`, and return it.

    Live non-integer cells are first written to `quarantine`. If `strict`, they fail the job.
    """
    with cached(cell_store.live_integers(cells, bad_bytes=True)) as live_cells:
        quarantine(cells, live_cells, output, strict)
        wide = cell_store.pivot_latest(live_cells, cell_store.MEASURE_QUALIFIERS)
        return write_table(wide[WIDE_COLUMNS], f"{output}/wide")


def profile_cells(
    cells: DataFrame,
    store: str,
    output: str,
    settings: ProfileSettings = CELL_SETTINGS,
    family: str = cell_store.LOGIN_FAMILY,
    strict: bool = False,
) -> ProfileModel:
    """Profile one column family's dynamic columns and publish the result to the cell `store`.

    Overwrites `quarantine` (non-integer cells), `profile` (CSV) and `model.json` under `output`.
    If `strict`, quarantined or missing cells fail the job.
    """
    spark = cells.sparkSession
    cells = cell_store.filter_by_family(cells, family)
    with cached(cell_store.live_integers(cells)) as live_cells:
        quarantine(cells, live_cells, output, strict)
        # Use generated names because qualifiers are case-sensitive and column names are not.
        qualifiers = {
            f"feature_{i}": name
            for i, name in enumerate(_integer_qualifiers(live_cells))
        }
        wide = cell_store.pivot_latest(
            live_cells.filter(cell_store.has_qualifier_in(qualifiers)), qualifiers
        )
        with cached(wide.select("row_key", *qualifiers)) as points:
            if strict or settings.missing == "error":
                _require_complete_cells(points, qualifiers)
            model = train(points, ["row_key"], list(qualifiers), settings)
    model = model.renamed(list(qualifiers.values()))

    profile = model.profile(spark).withColumnRenamed("prediction", "center_id")
    write_csv(with_published_names(profile), f"{output}/profile")
    model.save(spark, model_path(output))
    publish(profile, store)
    return model


def quarantine(
    cells: DataFrame, live_cells: DataFrame, output: str, strict: bool = False
) -> None:
    """Write live non-integer cells to `quarantine`, then raise if `strict` and there are any."""
    quarantined = write_table(
        cell_store.bad_cells(cells, live_cells), f"{output}/quarantine"
    )
    if strict:
        cell_store.require_valid_cells(quarantined)


def _integer_qualifiers(live_cells: DataFrame) -> list[str]:
    """Return the sorted qualifiers that have at least one live integer cell."""
    spark = live_cells.sparkSession
    limit = limits.DENSE_FEATURES
    qualifiers = (
        live_cells.filter("value IS NOT NULL")
        .select(cell_store.text("qualifier"))
        .distinct()
    )
    qualifier_rows = qualifiers.limit(limit.of(spark) + 1).collect()
    limit.require(spark, len(qualifier_rows))
    if not qualifier_rows:
        raise EmptyInputError("no cell of the family holds an integer")
    return sorted(row.qualifier for row in qualifier_rows)


def _require_complete_cells(points: DataFrame, qualifiers: dict[str, str]) -> None:
    row_count, non_null_counts = points.agg(
        F.count("*"), F.array(*map(F.count, qualifiers))
    ).first()
    if incomplete := [
        name
        for name, count in zip(qualifiers.values(), non_null_counts)
        if count < row_count
    ]:
        raise MissingValuesError(
            f"qualifiers with absent cells: {', '.join(incomplete)}"
        )
