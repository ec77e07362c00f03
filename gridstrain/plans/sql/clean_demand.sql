-- First arrival per (site, timestamp, region), then positive demand only.
SELECT seq, site, "timestamp", region, region_source, demand_mw, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) AS rn
    FROM demand_feed)
WHERE rn = 1 AND demand_mw IS NOT NULL AND NOT isnan(demand_mw) AND demand_mw > 0
