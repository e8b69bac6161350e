-- Lines of each file's latest delivery, text unchanged.
WITH latest AS (
    SELECT DISTINCT l.set_id, l.path, l.line_no, l.value, l.loaded_at
    FROM point_lines l
    JOIN (SELECT path, max(loaded_at) AS loaded_at FROM point_lines GROUP BY path) t
      ON l.path = t.path AND l.loaded_at = t.loaded_at
)
SELECT set_id, path, line_no, value FROM latest
