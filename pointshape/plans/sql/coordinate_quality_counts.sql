-- Missing, NaN, infinite and out-of-cube counts per set and axis over stored rows.
SELECT p.set_id, 0 AS axis, count(*) AS row_count,
       count_if(p.a IS NULL) AS nulls, count_if(isnan(p.a)) AS nans, count_if(isinf(p.a)) AS infinities,
       count_if(NOT isnan(p.a) AND NOT isinf(p.a) AND (p.a < 0 OR p.a > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
UNION ALL
SELECT p.set_id, 1 AS axis, count(*) AS row_count,
       count_if(p.b IS NULL) AS nulls, count_if(isnan(p.b)) AS nans, count_if(isinf(p.b)) AS infinities,
       count_if(NOT isnan(p.b) AND NOT isinf(p.b) AND (p.b < 0 OR p.b > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
UNION ALL
SELECT p.set_id, 2 AS axis, count(*) AS row_count,
       count_if(p.c IS NULL) AS nulls, count_if(isnan(p.c)) AS nans, count_if(isinf(p.c)) AS infinities,
       count_if(NOT isnan(p.c) AND NOT isinf(p.c) AND (p.c < 0 OR p.c > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
UNION ALL
SELECT p.set_id, 3 AS axis, count(*) AS row_count,
       count_if(p.d IS NULL) AS nulls, count_if(isnan(p.d)) AS nans, count_if(isinf(p.d)) AS infinities,
       count_if(NOT isnan(p.d) AND NOT isinf(p.d) AND (p.d < 0 OR p.d > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
UNION ALL
SELECT p.set_id, 4 AS axis, count(*) AS row_count,
       count_if(p.e IS NULL) AS nulls, count_if(isnan(p.e)) AS nans, count_if(isinf(p.e)) AS infinities,
       count_if(NOT isnan(p.e) AND NOT isinf(p.e) AND (p.e < 0 OR p.e > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
UNION ALL
SELECT p.set_id, 5 AS axis, count(*) AS row_count,
       count_if(p.f IS NULL) AS nulls, count_if(isnan(p.f)) AS nans, count_if(isinf(p.f)) AS infinities,
       count_if(NOT isnan(p.f) AND NOT isinf(p.f) AND (p.f < 0 OR p.f > s.side)) AS outside
FROM points p LEFT JOIN point_sets s ON p.set_id = s.set_id GROUP BY p.set_id
