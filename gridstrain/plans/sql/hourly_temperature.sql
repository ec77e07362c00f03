-- Hourly mean temperature per site from first-arrival, usable readings.
WITH t_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) AS rn
        FROM temperature_feed) WHERE rn = 1
)
SELECT site, date_trunc('hour', "timestamp") AS "timestamp",
       arg_min(location, ("timestamp", seq)) FILTER (WHERE location IS NOT NULL) AS location,
       avg(temp_f) AS temp_f,
       avg(temp_c) FILTER (WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)) AS temp_c
FROM t_first WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
GROUP BY site, date_trunc('hour', "timestamp")
