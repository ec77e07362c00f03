-- Per site, the latest 24 rows, newest first.
SELECT site, CAST(rank AS INTEGER) AS rank, "timestamp", temp_f, demand_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY "timestamp" DESC) AS rank FROM hourly_history)
WHERE rank <= 24
