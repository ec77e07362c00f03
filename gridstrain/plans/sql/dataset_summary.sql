-- Per site: size, time range, value ranges and rows with any null column.
SELECT site, count(*) AS n_rows, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       min(temp_f) AS min_temp_f, max(temp_f) AS max_temp_f,
       min(demand_mw) AS min_demand_mw, max(demand_mw) AS max_demand_mw,
       count(*) FILTER (WHERE site IS NULL OR "timestamp" IS NULL OR location IS NULL OR temp_f IS NULL
           OR temp_c IS NULL OR region IS NULL OR region_source IS NULL OR demand_mw IS NULL
           OR hour IS NULL OR day_of_week IS NULL OR month IS NULL OR is_weekend IS NULL
           OR week_of_year IS NULL OR day_of_year IS NULL) AS rows_with_null
FROM hourly_history GROUP BY site
