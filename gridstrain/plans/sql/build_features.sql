-- Per site by time: calendar parts as stored, trailing means, row deltas and
-- season; rows lacking any feature (the first 24 of each site) are dropped.
WITH f AS (
    SELECT site, "timestamp", hour, day_of_week, month, CAST(is_weekend AS INTEGER) AS is_weekend, temp_f,
           avg(temp_f) OVER (PARTITION BY site ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS temp_rolling_3h,
           CASE WHEN count(temp_f) OVER (PARTITION BY site ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) >= 6
                THEN avg(temp_f) OVER (PARTITION BY site ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS temp_rolling_24h,
           temp_f - lag(temp_f, 6) OVER (PARTITION BY site ORDER BY "timestamp") AS temp_delta_6h,
           temp_f - lag(temp_f, 24) OVER (PARTITION BY site ORDER BY "timestamp") AS temp_delta_24h,
           CAST(CASE WHEN month IN (12, 1, 2) THEN 0 WHEN month IN (3, 4, 5) THEN 1
                     WHEN month IN (6, 7, 8) THEN 2 ELSE 3 END AS INTEGER) AS season,
           demand_mw
    FROM hourly_history
)
SELECT * FROM f
WHERE hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL AND is_weekend IS NOT NULL
  AND temp_f IS NOT NULL AND temp_rolling_3h IS NOT NULL AND temp_rolling_24h IS NOT NULL
  AND temp_delta_6h IS NOT NULL AND temp_delta_24h IS NOT NULL
