-- Validity classes of the delivered vectors per set.
WITH classed AS (
    SELECT v.*, s.n_dims, s.side, s.exclude_axis, s.exclude_values, CASE
        WHEN v.coords IS NULL THEN 'null_array'
        WHEN len(v.coords) <> s.n_dims THEN 'wrong_length'
        WHEN len(list_filter(v.coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_element'
        WHEN len(list_filter(v.coords, lambda x: x < 0 OR x > s.side)) > 0 THEN 'outside'
        ELSE 'good' END AS class
    FROM point_vectors v JOIN point_sets s ON v.set_id = s.set_id
)
SELECT set_id, count(*) AS row_count, count_if(class = 'null_array') AS null_array,
       count_if(class = 'wrong_length') AS wrong_length, count_if(class = 'bad_element') AS bad_element,
       count_if(class = 'outside') AS outside, count_if(class = 'good') AS good
FROM classed GROUP BY set_id
