-- Sites where exactly one of temperature and demand comes from a synthetic source.
WITH t AS (
    SELECT site, arg_min(source, seq) AS temperature_source FROM temperature_feed GROUP BY site
), d AS (
    SELECT site, arg_min(region_source, seq) FILTER (WHERE region_source IS NOT NULL) AS demand_source
    FROM demand_feed GROUP BY site
), j AS (
    SELECT coalesce(t.site, d.site) AS site, temperature_source, demand_source,
           coalesce(lower(trim(temperature_source)) = 'simulate', false)
               <> coalesce(demand_source = 'Simulated', false) AS mismatch
    FROM t FULL OUTER JOIN d ON t.site = d.site
)
SELECT site, temperature_source, demand_source, mismatch FROM j
