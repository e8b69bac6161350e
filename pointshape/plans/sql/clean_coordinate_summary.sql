-- Count, mean, sample standard deviation and range per set and axis of the clean points.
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
)
SELECT set_id, 0 AS axis, count(*) AS n, avg(a) AS mean, stddev_samp(a) AS stddev, min(a) AS lo, max(a) AS hi FROM clean GROUP BY set_id
UNION ALL
SELECT set_id, 1 AS axis, count(*) AS n, avg(b) AS mean, stddev_samp(b) AS stddev, min(b) AS lo, max(b) AS hi FROM clean GROUP BY set_id
UNION ALL
SELECT set_id, 2 AS axis, count(*) AS n, avg(c) AS mean, stddev_samp(c) AS stddev, min(c) AS lo, max(c) AS hi FROM clean GROUP BY set_id
UNION ALL
SELECT set_id, 3 AS axis, count(*) AS n, avg(d) AS mean, stddev_samp(d) AS stddev, min(d) AS lo, max(d) AS hi FROM clean GROUP BY set_id
UNION ALL
SELECT set_id, 4 AS axis, count(*) AS n, avg(e) AS mean, stddev_samp(e) AS stddev, min(e) AS lo, max(e) AS hi FROM clean GROUP BY set_id
UNION ALL
SELECT set_id, 5 AS axis, count(*) AS n, avg(f) AS mean, stddev_samp(f) AS stddev, min(f) AS lo, max(f) AS hi FROM clean GROUP BY set_id
