-- Cube side: twice the mean reach from the published centre.
WITH curated AS (
    SELECT DISTINCT ON (p.point_id) p.point_id, p.set_id, p.a, p.b, p.c, p.d, p.e, p.f, p.captured_at, p.loaded_at
    FROM points p JOIN point_sets s ON p.set_id = s.set_id
    WHERE p.a IS NOT NULL AND NOT isnan(p.a) AND p.a >= 0 AND p.a <= s.side
      AND p.b IS NOT NULL AND NOT isnan(p.b) AND p.b >= 0 AND p.b <= s.side
      AND p.c IS NOT NULL AND NOT isnan(p.c) AND p.c >= 0 AND p.c <= s.side
      AND p.d IS NOT NULL AND NOT isnan(p.d) AND p.d >= 0 AND p.d <= s.side
      AND p.e IS NOT NULL AND NOT isnan(p.e) AND p.e >= 0 AND p.e <= s.side
      AND p.f IS NOT NULL AND NOT isnan(p.f) AND p.f >= 0 AND p.f <= s.side
    ORDER BY p.point_id, p.loaded_at DESC
),
clean AS (
    SELECT c.point_id, c.set_id, c.a, c.b, c.c, c.d, c.e, c.f
    FROM curated c LEFT JOIN point_sets s ON c.set_id = s.set_id
    WHERE s.exclude_axis IS NULL
       OR NOT coalesce(list_contains(s.exclude_values, CASE s.exclude_axis WHEN 0 THEN c.a WHEN 1 THEN c.b WHEN 2 THEN c.c WHEN 3 THEN c.d WHEN 4 THEN c.e WHEN 5 THEN c.f END), false)
),
current_model AS (
    SELECT m.* FROM centroid_models m
    JOIN (SELECT set_id, max(version) AS version FROM centroid_models GROUP BY set_id) v
      ON m.set_id = v.set_id AND m.version = v.version
),
distances AS (
    SELECT c.*, m.model_id, m.cluster, (c.a - m.center[1]) * (c.a - m.center[1]) + (c.b - m.center[2]) * (c.b - m.center[2]) + (c.c - m.center[3]) * (c.c - m.center[3]) + (c.d - m.center[4]) * (c.d - m.center[4]) + (c.e - m.center[5]) * (c.e - m.center[5]) + (c.f - m.center[6]) * (c.f - m.center[6]) AS d2
    FROM clean c JOIN current_model m ON c.set_id = m.set_id
),
labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, cluster) AS rn FROM distances
    ) WHERE rn = 1
),
bounds AS (
SELECT set_id, cluster, 0 AS axis, min(a) AS lo, max(a) AS hi FROM labelled GROUP BY set_id, cluster
UNION ALL
SELECT set_id, cluster, 1 AS axis, min(b) AS lo, max(b) AS hi FROM labelled GROUP BY set_id, cluster
UNION ALL
SELECT set_id, cluster, 2 AS axis, min(c) AS lo, max(c) AS hi FROM labelled GROUP BY set_id, cluster
UNION ALL
SELECT set_id, cluster, 3 AS axis, min(d) AS lo, max(d) AS hi FROM labelled GROUP BY set_id, cluster
UNION ALL
SELECT set_id, cluster, 4 AS axis, min(e) AS lo, max(e) AS hi FROM labelled GROUP BY set_id, cluster
UNION ALL
SELECT set_id, cluster, 5 AS axis, min(f) AS lo, max(f) AS hi FROM labelled GROUP BY set_id, cluster
),
reach AS (
    SELECT b.set_id, b.cluster, b.axis, abs(b.hi - m.center[b.axis + 1]) AS reach
    FROM bounds b JOIN current_model m ON b.set_id = m.set_id AND b.cluster = m.cluster
)
SELECT set_id, cluster, 2 * avg(reach) AS side FROM reach GROUP BY set_id, cluster
