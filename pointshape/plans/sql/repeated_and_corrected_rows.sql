-- Repeated rows and corrected point ids per set.
WITH distinct_rows AS (
    SELECT point_id, set_id, a, b, c, d, e, f, captured_at, loaded_at, batch, count(*) AS copies
    FROM points GROUP BY ALL
),
per_point AS (
    SELECT set_id, point_id, count(*) AS versions, sum(copies) AS copies FROM distinct_rows GROUP BY set_id, point_id
)
SELECT set_id, sum(copies)::BIGINT AS row_count, sum(versions)::BIGINT AS distinct_rows,
       (sum(copies) - sum(versions))::BIGINT AS repeated_rows, count(point_id)::BIGINT AS point_ids,
       count_if(versions > 1)::BIGINT AS corrected_ids
FROM per_point GROUP BY set_id
