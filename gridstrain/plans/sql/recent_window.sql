-- Per site, rows of the seven days before the latest observed hour, or the
-- latest 24 rows of a site with none in that window.
WITH a AS (SELECT max("timestamp") - INTERVAL 7 DAY AS cutoff FROM hourly_history),
r AS (
    SELECT h.*, max("timestamp") OVER (PARTITION BY site) AS last_ts,
           row_number() OVER (PARTITION BY site ORDER BY "timestamp" DESC) AS rn
    FROM hourly_history h
)
SELECT site, "timestamp", temp_f, demand_mw FROM r, a
WHERE (last_ts >= cutoff AND "timestamp" >= cutoff) OR (last_ts < cutoff AND rn <= 24)
