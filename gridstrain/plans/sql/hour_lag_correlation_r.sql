-- Per site and clock-hour lag over distinct hours: pairs and rounded correlation.
WITH once AS (SELECT DISTINCT site, "timestamp", temp_f, demand_mw FROM hourly_history),
lags(k) AS (VALUES (0), (1), (2), (3), (6), (12), (24)),
pairs AS (
    SELECT d.site, k, d.demand_mw, t.temp_f AS t
    FROM once d, lags JOIN once t ON t.site = d.site AND t."timestamp" + k * INTERVAL 1 HOUR = d."timestamp"
)
SELECT site, CAST(k AS INTEGER) AS lag_hours, count(*) AS n_pairs,
       round(regr_sxy(demand_mw, t) / nullif(sqrt(regr_sxx(demand_mw, t) * regr_syy(demand_mw, t)), 0), 4) AS pearson_r
FROM pairs GROUP BY ALL HAVING count(*) >= 20
