-- Points whose curated row came with the newest batch of its set, and what is left without these batches.
WITH newest AS (
    SELECT DISTINCT ON (set_id) set_id, batch
    FROM points
    ORDER BY set_id, loaded_at DESC, batch DESC
), valid AS (
    SELECT p.*, EXISTS (SELECT 1 FROM newest n WHERE n.set_id = p.set_id AND n.batch = p.batch) AS withdrawn
    FROM points p JOIN point_sets s ON p.set_id = s.set_id
    WHERE p.a BETWEEN 0 AND s.side AND p.b BETWEEN 0 AND s.side AND p.c BETWEEN 0 AND s.side
      AND p.d BETWEEN 0 AND s.side AND p.e BETWEEN 0 AND s.side AND p.f BETWEEN 0 AND s.side
), former AS (
    SELECT DISTINCT ON (point_id) point_id, set_id, withdrawn FROM valid ORDER BY point_id, loaded_at DESC
), present AS (
    SELECT DISTINCT ON (point_id) * FROM valid WHERE NOT withdrawn ORDER BY point_id, loaded_at DESC
)
SELECT f.point_id, coalesce(c.set_id, f.set_id) AS set_id,
       CASE WHEN c.point_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       c.a, c.b, c.c, c.d, c.e, c.f, c.captured_at, c.loaded_at
FROM former f LEFT JOIN present c ON f.point_id = c.point_id
WHERE f.withdrawn
