-- Latest valid version of every delivered point.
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
)
SELECT * FROM curated
