-- Current model centres, one row per cluster and axis.
WITH current_model AS (
    SELECT m.* FROM centroid_models m
    JOIN (SELECT set_id, max(version) AS version FROM centroid_models GROUP BY set_id) v
      ON m.set_id = v.set_id AND m.version = v.version
)
SELECT set_id, cluster, (generate_subscripts(center, 1) - 1)::INT AS axis, unnest(center) AS value FROM current_model
