-- Per site, the first 100 rows in time order.
SELECT site, CAST(step AS INTEGER) AS step, "timestamp", temp_f, demand_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY "timestamp") AS step FROM hourly_history)
WHERE step <= 100
