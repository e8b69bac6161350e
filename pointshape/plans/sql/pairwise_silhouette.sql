-- Mean silhouette per set from all point pairs, squared Euclidean distance.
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
sizes AS (SELECT set_id, cluster, count(*) AS n FROM labelled GROUP BY set_id, cluster),
pair_means AS (
    SELECT x.point_id, x.set_id, x.cluster AS own, y.cluster AS other,
           sum((x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b) + (x.c - y.c) * (x.c - y.c) + (x.d - y.d) * (x.d - y.d) + (x.e - y.e) * (x.e - y.e) + (x.f - y.f) * (x.f - y.f)) AS total
    FROM labelled x JOIN labelled y ON x.set_id = y.set_id AND x.point_id <> y.point_id
    GROUP BY x.point_id, x.set_id, x.cluster, y.cluster
),
per_point AS (
    SELECT l.point_id, l.set_id, so.n AS n_own,
           max(CASE WHEN pm.other = l.cluster THEN pm.total / (so.n - 1) END) AS a,
           min(CASE WHEN pm.other <> l.cluster THEN pm.total / st.n END) AS b
    FROM labelled l
    JOIN sizes so ON so.set_id = l.set_id AND so.cluster = l.cluster
    LEFT JOIN pair_means pm ON pm.point_id = l.point_id
    LEFT JOIN sizes st ON st.set_id = l.set_id AND st.cluster = pm.other
    GROUP BY l.point_id, l.set_id, so.n
)
SELECT set_id, avg(CASE WHEN b IS NULL THEN NULL
                        WHEN n_own = 1 THEN 0.0
                        WHEN a = 0 AND b = 0 THEN 0.0
                        ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM per_point GROUP BY set_id
