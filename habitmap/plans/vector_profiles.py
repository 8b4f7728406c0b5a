"""Profile daily vectors using cluster centers supplied by the caller."""

from pyspark.sql import DataFrame

from habitmap.operators.centers import Centers, assign
from habitmap.operators.profile import (
    DEFAULT_RULE,
    ThresholdRule,
    cluster_profile,
    with_density,
)
from habitmap.sources.tables import read_csv, write_csv, write_table


def write_profile(
    vectors_df: DataFrame,
    centers: Centers,
    output_dir: str,
    rule: ThresholdRule = DEFAULT_RULE,
) -> DataFrame:
    """Write the table `profile` and the CSV directory `profile_csv`, then read the CSV back."""
    profile_df = cluster_profile(assign(vectors_df, centers), centers, rule)
    saved_df = write_table(profile_df, f"{output_dir}/profile")
    write_csv(saved_df, f"{output_dir}/profile_csv")
    return read_csv(
        vectors_df.sparkSession, f"{output_dir}/profile_csv", saved_df.schema
    )


def quarantine_sparse_clusters(
    vectors_df: DataFrame,
    centers: Centers,
    output_dir: str,
    rule: ThresholdRule = DEFAULT_RULE,
) -> DataFrame:
    """Write the members of sparse clusters to the table `review`, and return all others.

    In each row, `features` is replaced by the cluster's `center` and `density` and the Euclidean
    distance to that center.
    """
    keys = vectors_df.drop("features").columns
    members_df = with_density(assign(vectors_df, centers, squared=False)).select(
        *keys, "center_id", centers.vector().alias("center"), "density", "dist"
    )
    write_table(members_df.filter(~rule.is_dense()), f"{output_dir}/review")
    return members_df.filter(rule.is_dense())
