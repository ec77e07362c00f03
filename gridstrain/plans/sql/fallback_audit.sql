-- Per site, deliveries that used the system total instead of the zone.
WITH once AS (SELECT DISTINCT seq, site, region_source FROM demand_feed)
SELECT site, count(*) AS total_rows,
       count(*) FILTER (WHERE region_source = 'TOTAL_fallback') AS fallback_rows,
       count(*) FILTER (WHERE region_source = 'TOTAL_fallback') > 0 AS warning
FROM once GROUP BY site
