-- Combined hourly table from the raw feeds: first arrival per reading key,
-- usable values only, hourly means, inner join per site and hour, calendar.
WITH t_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) AS rn
        FROM temperature_feed) WHERE rn = 1
), t_hour AS (
    SELECT site, date_trunc('hour', "timestamp") AS ts,
           arg_min(location, ("timestamp", seq)) FILTER (WHERE location IS NOT NULL) AS location,
           avg(temp_f) AS temp_f,
           avg(temp_c) FILTER (WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)) AS temp_c
    FROM t_first WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
    GROUP BY ALL
), d_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) AS rn
        FROM demand_feed) WHERE rn = 1
), d_hour AS (
    SELECT site, date_trunc('hour', "timestamp") AS ts,
           arg_min(region, ("timestamp", seq)) AS region,
           arg_min(region_source, ("timestamp", seq)) FILTER (WHERE region_source IS NOT NULL) AS region_source,
           avg(demand_mw) AS demand_mw
    FROM d_first WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw) AND demand_mw > 0
    GROUP BY ALL
)
SELECT t.site, t.ts AS "timestamp", location, temp_f, temp_c, region, region_source, demand_mw,
       CAST(hour(t.ts) AS INTEGER) AS hour, CAST(isodow(t.ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(t.ts) AS INTEGER) AS month, isodow(t.ts) >= 6 AS is_weekend,
       CAST(weekofyear(t.ts) AS INTEGER) AS week_of_year, CAST(dayofyear(t.ts) AS INTEGER) AS day_of_year
FROM t_hour t JOIN d_hour d ON t.site = d.site AND t.ts = d.ts
