"""DuckDB SQL equivalents of the `clustering` queries that do not fit a model."""

from habitmap.queries.shared_sql import SLOT_MEANS, is_valid_vector, squared_distance

_RANKED = f"""
    ranked AS (
        SELECT center_set, vector_id, features, center_id,
            {squared_distance("features", "center")} AS dist,
            row_number() OVER (PARTITION BY center_set, vector_id ORDER BY dist, center_id) AS rank
        FROM day_vectors, given_centers
        WHERE {is_valid_vector("features")} AND {is_valid_vector("center")}
    )"""

NEAREST_CENTERS = f"""
    WITH {_RANKED}
    SELECT vector_id, a.center_id, a.dist AS squared_dist, sqrt(a.dist) AS dist,
        b.center_id AS second_id, sqrt(b.dist) AS second_dist
    FROM day_vectors
    LEFT JOIN (FROM ranked WHERE center_set = 'main' AND rank = 1) a USING (vector_id)
    LEFT JOIN (FROM ranked WHERE center_set = 'main' AND rank = 2) b USING (vector_id)"""

_SILHOUETTE = """
    CASE
        WHEN neighbour_dist IS NULL THEN NULL
        WHEN own_dist IS NULL OR greatest(own_dist, neighbour_dist) = 0 THEN 0
        ELSE (neighbour_dist - own_dist) / greatest(own_dist, neighbour_dist)
    END"""
_POINT_SILHOUETTES = f"""
    {_RANKED},
    members AS MATERIALIZED (SELECT * FROM ranked WHERE rank = 1),
    means AS (
        SELECT center_set, center_id, count(*) AS size, [{SLOT_MEANS}] AS mean
        FROM members GROUP BY 1, 2
    ),
    clusters AS (
        SELECT center_set, center_id AS other_id, size, mean,
            avg({squared_distance("features", "mean")}) AS spread
        FROM members JOIN means USING (center_set, center_id) GROUP BY ALL
    ),
    to_clusters AS (
        SELECT *, {squared_distance("features", "mean")} + spread AS mean_dist
        FROM members JOIN clusters USING (center_set)
    ),
    points AS (
        SELECT center_set, vector_id, center_id, dist,
            max(mean_dist * size / nullif(size - 1, 0)) FILTER (other_id = center_id) AS own_dist,
            first(other_id ORDER BY mean_dist, other_id) FILTER (other_id <> center_id)
                AS neighbour_id,
            min(mean_dist) FILTER (other_id <> center_id) AS neighbour_dist,
            {_SILHOUETTE} AS silhouette
        FROM to_clusters GROUP BY 1, 2, 3, 4
    )"""

POINT_SILHOUETTES = f"""
    WITH {_POINT_SILHOUETTES}
    SELECT * EXCLUDE (center_set, dist) FROM points WHERE center_set = 'main'"""

CENTER_SET_SCORES = f"""
    WITH {_POINT_SILHOUETTES},
    sets AS (
        SELECT center_set, count(*)::INT AS k FROM given_centers
        WHERE {is_valid_vector("center")} GROUP BY 1
    ),
    scores AS (
        SELECT center_set, k, count(DISTINCT center_id)::INT AS used_centers,
            coalesce(sum(dist), 0) AS cost, avg(silhouette) AS silhouette
        FROM sets LEFT JOIN points USING (center_set) GROUP BY 1, 2
    )
    SELECT *, coalesce(silhouette > 0, false)
        AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k, center_set) = 1 AS is_best
    FROM scores"""

LABEL_SILHOUETTES = f"""
    WITH labelled AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS x FROM embeddings
        WHERE label IS NOT NULL AND {is_valid_vector("embedding", 64)}
    ),
    to_labels AS (
        SELECT a.vec_id, a.label, b.label AS other,
            avg(list_distance(a.x, b.x)) FILTER (a.vec_id <> b.vec_id) AS mean_dist
        FROM labelled a, labelled b GROUP BY 1, 2, 3
    ),
    points AS (
        SELECT label, max(mean_dist) FILTER (other = label) AS own_dist,
            min(mean_dist) FILTER (other <> label) AS neighbour_dist, {_SILHOUETTE} AS score
        FROM to_labels GROUP BY vec_id, label
    )
    SELECT label, count(*) AS members, avg(score) AS silhouette,
        (SELECT avg(score) FROM points) AS overall
    FROM points GROUP BY 1"""
