-- Per distinct observed hour, the ten features without history.
SELECT DISTINCT site, "timestamp", hour, day_of_week, month,
       CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, temp_f,
       temp_f AS temp_rolling_3h, temp_f AS temp_rolling_24h, 0.0 AS temp_delta_6h, 0.0 AS temp_delta_24h,
       CAST(CASE WHEN month IN (12, 1, 2) THEN 0 WHEN month IN (3, 4, 5) THEN 1
                 WHEN month IN (6, 7, 8) THEN 2 ELSE 3 END AS INTEGER) AS season
FROM hourly_history
