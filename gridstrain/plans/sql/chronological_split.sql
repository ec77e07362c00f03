-- Feature rows (from the 25th row of each site on) numbered by time; the
-- first floor(0.8 n) are train.
WITH f AS (
    SELECT site, "timestamp", row_number() OVER (PARTITION BY site ORDER BY "timestamp") AS rn
    FROM hourly_history
), kept AS (
    SELECT site, "timestamp", rn - 24 AS row_number, count(*) OVER (PARTITION BY site) AS n
    FROM f WHERE rn > 24
)
SELECT site, row_number, "timestamp", CASE WHEN row_number <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM kept
