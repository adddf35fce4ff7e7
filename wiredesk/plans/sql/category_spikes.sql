WITH sums AS (
    SELECT *, coalesce(sum(count) OVER hour_before, 0) AS total,
           coalesce(sum(count * count) OVER hour_before, 0) AS squares
    FROM minutes
    WINDOW hour_before AS (
        PARTITION BY category ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
),
scaled AS (SELECT *, 60 * count - total AS excess, 60 * squares - total * total AS spread FROM sums)
SELECT window_start, category, count, total / 60 AS baseline_mean, sqrt(spread) / 60 AS baseline_sd
FROM scaled WHERE count >= 3 AND excess > 0 AND excess * excess > 9 * spread
