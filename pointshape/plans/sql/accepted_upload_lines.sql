-- Upload lines of the latest deliveries that parse into valid points.
WITH latest AS (
    SELECT DISTINCT l.set_id, l.path, l.line_no, l.value, l.loaded_at
    FROM point_lines l
    JOIN (SELECT path, max(loaded_at) AS loaded_at FROM point_lines GROUP BY path) t
      ON l.path = t.path AND l.loaded_at = t.loaded_at
),
parsed AS (
    SELECT l.*, s.n_dims, s.side, string_split(l.value, ',') AS fields
    FROM latest l JOIN point_sets s ON l.set_id = s.set_id
),
valued AS (
    SELECT *, list_transform(
                  list_transform(fields[1:n_dims], lambda g: regexp_replace(g, '^[ \t\r]+|[ \t\r]+$', '', 'g')),
                  lambda f: CASE WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f AS DOUBLE)
                  WHEN regexp_full_match(lower(f), '[+-]?nan') THEN 'NaN'::DOUBLE
                  WHEN regexp_full_match(lower(f), '-(inf|infinity)') THEN '-Infinity'::DOUBLE
                  WHEN regexp_full_match(lower(f), '[+]?(inf|infinity)') THEN 'Infinity'::DOUBLE END) AS coords
    FROM parsed
),
checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, '[ \t\r]*') THEN 'blank'
        WHEN len(fields) < n_dims THEN 'short'
        WHEN len(list_filter(coords, lambda v: v IS NULL)) > 0 THEN 'not_a_number'
        WHEN len(list_filter(coords, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'not_finite'
        WHEN len(list_filter(coords, lambda v: v < 0 OR v > side)) > 0 THEN 'outside_cube'
    END AS reason
    FROM valued
)
SELECT set_id, path, line_no, coords FROM checked WHERE reason IS NULL
