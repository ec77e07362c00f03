-- Hourly mean demand per site from first-arrival, positive values.
WITH d_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) AS rn
        FROM demand_feed) WHERE rn = 1
)
SELECT site, date_trunc('hour', "timestamp") AS "timestamp",
       arg_min(region, ("timestamp", seq)) AS region,
       arg_min(region_source, ("timestamp", seq)) FILTER (WHERE region_source IS NOT NULL) AS region_source,
       avg(demand_mw) AS demand_mw
FROM d_first WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw) AND demand_mw > 0
GROUP BY site, date_trunc('hour', "timestamp")
