-- The report's statistics per site with at least 24 rows (p-values and wording apart).
WITH fit AS (
    SELECT site, count(*) AS n_samples, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
           regr_sxy(demand_mw, temp_f) / nullif(sqrt(regr_sxx(demand_mw, temp_f) * regr_syy(demand_mw, temp_f)), 0) AS r,
           regr_sxy(demand_mw, temp_f) / nullif(regr_sxx(demand_mw, temp_f), 0) AS slope,
           avg(demand_mw) AS mean_demand,
           quantile_cont(demand_mw, 0.70) AS d70, quantile_cont(demand_mw, 0.85) AS d85,
           quantile_cont(demand_mw, 0.95) AS d95, quantile_cont(temp_f, 0.70) AS t70,
           quantile_cont(temp_f, 0.85) AS t85, quantile_cont(temp_f, 0.95) AS t95
    FROM hourly_history GROUP BY site HAVING count(*) >= 24
), lagged AS (
    SELECT site, demand_mw,
           lag(temp_f, 0) OVER w AS t0, lag(temp_f, 1) OVER w AS t1, lag(temp_f, 2) OVER w AS t2,
           lag(temp_f, 3) OVER w AS t3, lag(temp_f, 6) OVER w AS t6, lag(temp_f, 12) OVER w AS t12,
           lag(temp_f, 24) OVER w AS t24
    FROM hourly_history WINDOW w AS (PARTITION BY site ORDER BY "timestamp")
), pairs AS (
    UNPIVOT lagged ON t0 AS '0', t1 AS '1', t2 AS '2', t3 AS '3', t6 AS '6', t12 AS '12', t24 AS '24'
    INTO NAME lag_name VALUE t
), lags AS (
    SELECT site, CAST(lag_name AS INTEGER) AS lag_hours,
           round(regr_sxy(demand_mw, t) / nullif(sqrt(regr_sxx(demand_mw, t) * regr_syy(demand_mw, t)), 0), 4) AS r
    FROM pairs GROUP BY ALL HAVING regr_count(demand_mw, t) >= 20
), best AS (
    SELECT site, arg_max(lag_hours, (abs(r), -lag_hours)) AS best_lag_hours,
           arg_max(r, (abs(r), -lag_hours)) AS best_lag_r
    FROM lags WHERE r IS NOT NULL AND NOT isnan(r) GROUP BY site
)
SELECT f.site, n_samples, start_ts, end_ts, round(r, 4) AS pearson_r, round(slope, 2) AS slope_mw_per_f,
       round(slope * 10 / mean_demand * 100, 2) AS slope_pct_per_10f, round(mean_demand, 0) AS mean_demand_mw,
       best_lag_hours, best_lag_r, coalesce(r < 0.2, false) AS sign_warning,
       round(d70, 0) AS demand_p70, round(d85, 0) AS demand_p85, round(d95, 0) AS demand_p95,
       round(t70, 1) AS temp_p70, round(t85, 1) AS temp_p85, round(t95, 1) AS temp_p95
FROM fit f LEFT JOIN best b ON f.site = b.site
