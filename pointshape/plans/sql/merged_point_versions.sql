-- Final state of every point after applying upserts and deletes.
WITH candidates AS (
    SELECT p.point_id, p.set_id, p.a, p.b, p.c, p.d, p.e, p.f, p.loaded_at AS t, 0 AS source, -1 AS cid, false AS is_delete
    FROM points p JOIN point_sets s ON p.set_id = s.set_id
    WHERE p.a IS NOT NULL AND NOT isnan(p.a) AND p.a >= 0 AND p.a <= s.side
      AND p.b IS NOT NULL AND NOT isnan(p.b) AND p.b >= 0 AND p.b <= s.side
      AND p.c IS NOT NULL AND NOT isnan(p.c) AND p.c >= 0 AND p.c <= s.side
      AND p.d IS NOT NULL AND NOT isnan(p.d) AND p.d >= 0 AND p.d <= s.side
      AND p.e IS NOT NULL AND NOT isnan(p.e) AND p.e >= 0 AND p.e <= s.side
      AND p.f IS NOT NULL AND NOT isnan(p.f) AND p.f >= 0 AND p.f <= s.side
    UNION ALL
    SELECT c.point_id, c.set_id, c.a, c.b, c.c, c.d, c.e, c.f, c.changed_at, 1, c.change_id, false
    FROM point_changes c JOIN point_sets s ON c.set_id = s.set_id
    WHERE lower(trim(c.op)) = 'upsert' AND c.a IS NOT NULL AND NOT isnan(c.a) AND c.a >= 0 AND c.a <= s.side
      AND c.b IS NOT NULL AND NOT isnan(c.b) AND c.b >= 0 AND c.b <= s.side
      AND c.c IS NOT NULL AND NOT isnan(c.c) AND c.c >= 0 AND c.c <= s.side
      AND c.d IS NOT NULL AND NOT isnan(c.d) AND c.d >= 0 AND c.d <= s.side
      AND c.e IS NOT NULL AND NOT isnan(c.e) AND c.e >= 0 AND c.e <= s.side
      AND c.f IS NOT NULL AND NOT isnan(c.f) AND c.f >= 0 AND c.f <= s.side
    UNION ALL
    SELECT c.point_id, c.set_id, NULL, NULL, NULL, NULL, NULL, NULL, c.changed_at, 1, c.change_id, true
    FROM point_changes c WHERE lower(trim(c.op)) = 'delete'
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY t DESC, source DESC, cid DESC) AS rn FROM candidates
    ) WHERE rn = 1
)
SELECT point_id, set_id, a, b, c, d, e, f, t AS version_at FROM winners WHERE NOT is_delete
