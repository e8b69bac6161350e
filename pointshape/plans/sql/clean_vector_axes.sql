-- Positions 1, 4 and 5 of every clean vector (NULL past the end).
WITH classed AS (
    SELECT v.*, s.n_dims, s.side, s.exclude_axis, s.exclude_values, CASE
        WHEN v.coords IS NULL THEN 'null_array'
        WHEN len(v.coords) <> s.n_dims THEN 'wrong_length'
        WHEN len(list_filter(v.coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_element'
        WHEN len(list_filter(v.coords, lambda x: x < 0 OR x > s.side)) > 0 THEN 'outside'
        ELSE 'good' END AS class
    FROM point_vectors v JOIN point_sets s ON v.set_id = s.set_id
),
latest AS (
    SELECT DISTINCT ON (vector_id) * FROM classed WHERE class = 'good' ORDER BY vector_id, loaded_at DESC
),
clean AS (
    SELECT * FROM latest
    WHERE exclude_axis IS NULL
       OR (coords[exclude_axis + 1] IS NOT NULL AND NOT coalesce(list_contains(exclude_values, coords[exclude_axis + 1]), false))
)
SELECT vector_id, set_id, coords[2] AS x1, coords[5] AS x4, coords[6] AS x5 FROM clean
