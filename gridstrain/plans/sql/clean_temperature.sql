-- First arrival per (site, timestamp, location), then usable Fahrenheit only.
SELECT seq, site, "timestamp", location, temp_f, temp_c, source, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) AS rn
    FROM temperature_feed)
WHERE rn = 1 AND temp_f IS NOT NULL AND NOT isnan(temp_f)
