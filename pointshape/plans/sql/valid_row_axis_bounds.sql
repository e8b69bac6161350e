-- Range of every axis per set over all valid delivered rows, repeats included.
WITH per_set AS (
    SELECT p.set_id, count(*) AS row_count, min(p.a) AS lo_0, max(p.a) AS hi_0, min(p.b) AS lo_1, max(p.b) AS hi_1, min(p.c) AS lo_2, max(p.c) AS hi_2, min(p.d) AS lo_3, max(p.d) AS hi_3, min(p.e) AS lo_4, max(p.e) AS hi_4, min(p.f) AS lo_5, max(p.f) AS hi_5
    FROM points p JOIN point_sets s ON p.set_id = s.set_id
    WHERE p.a IS NOT NULL AND NOT isnan(p.a) AND p.a >= 0 AND p.a <= s.side
      AND p.b IS NOT NULL AND NOT isnan(p.b) AND p.b >= 0 AND p.b <= s.side
      AND p.c IS NOT NULL AND NOT isnan(p.c) AND p.c >= 0 AND p.c <= s.side
      AND p.d IS NOT NULL AND NOT isnan(p.d) AND p.d >= 0 AND p.d <= s.side
      AND p.e IS NOT NULL AND NOT isnan(p.e) AND p.e >= 0 AND p.e <= s.side
      AND p.f IS NOT NULL AND NOT isnan(p.f) AND p.f >= 0 AND p.f <= s.side
    GROUP BY p.set_id
)
SELECT set_id, 0 AS axis, lo_0 AS lo, hi_0 AS hi, row_count FROM per_set
UNION ALL
SELECT set_id, 1 AS axis, lo_1 AS lo, hi_1 AS hi, row_count FROM per_set
UNION ALL
SELECT set_id, 2 AS axis, lo_2 AS lo, hi_2 AS hi, row_count FROM per_set
UNION ALL
SELECT set_id, 3 AS axis, lo_3 AS lo, hi_3 AS hi, row_count FROM per_set
UNION ALL
SELECT set_id, 4 AS axis, lo_4 AS lo, hi_4 AS hi, row_count FROM per_set
UNION ALL
SELECT set_id, 5 AS axis, lo_5 AS lo, hi_5 AS hi, row_count FROM per_set
