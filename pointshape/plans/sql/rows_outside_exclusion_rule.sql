-- Delivered rows, as stored, whose rule-axis value is not a listed bad value.
SELECT p.point_id, p.set_id, p.a, p.b, p.c, p.d, p.e, p.f, p.captured_at, p.loaded_at, p.batch
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id
WHERE s.exclude_axis IS NULL
   OR (CASE s.exclude_axis WHEN 0 THEN p.a WHEN 1 THEN p.b WHEN 2 THEN p.c WHEN 3 THEN p.d WHEN 4 THEN p.e WHEN 5 THEN p.f END IS NOT NULL AND NOT coalesce(list_contains(s.exclude_values, CASE s.exclude_axis WHEN 0 THEN p.a WHEN 1 THEN p.b WHEN 2 THEN p.c WHEN 3 THEN p.d WHEN 4 THEN p.e WHEN 5 THEN p.f END), false))
