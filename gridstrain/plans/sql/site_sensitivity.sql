-- Per site over the combined rows built from the raw feeds: sample size,
-- same-hour correlation, percent demand change per 10 F and the best row lag.
WITH t_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) AS rn
        FROM temperature_feed) WHERE rn = 1
), t_hour AS (
    SELECT site, date_trunc('hour', "timestamp") AS ts, avg(temp_f) AS temp_f
    FROM t_first WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
    GROUP BY ALL
), d_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) AS rn
        FROM demand_feed) WHERE rn = 1
), d_hour AS (
    SELECT site, date_trunc('hour', "timestamp") AS ts, avg(demand_mw) AS demand_mw
    FROM d_first WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw) AND demand_mw > 0
    GROUP BY ALL
), combined AS (
    SELECT t.site, t.ts, temp_f, demand_mw FROM t_hour t JOIN d_hour d ON t.site = d.site AND t.ts = d.ts
), fit AS (
    SELECT site, count(*) AS n_samples,
           regr_sxy(demand_mw, temp_f) / nullif(sqrt(regr_sxx(demand_mw, temp_f) * regr_syy(demand_mw, temp_f)), 0) AS pearson_r,
           regr_sxy(demand_mw, temp_f) / nullif(regr_sxx(demand_mw, temp_f), 0) * 10 / avg(demand_mw) * 100 AS slope_pct_per_10f
    FROM combined GROUP BY site
), lagged AS (
    SELECT site, demand_mw,
           lag(temp_f, 0) OVER w AS t0, lag(temp_f, 1) OVER w AS t1, lag(temp_f, 2) OVER w AS t2,
           lag(temp_f, 3) OVER w AS t3, lag(temp_f, 6) OVER w AS t6, lag(temp_f, 12) OVER w AS t12,
           lag(temp_f, 24) OVER w AS t24
    FROM combined WINDOW w AS (PARTITION BY site ORDER BY ts)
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
SELECT f.site, n_samples, pearson_r, slope_pct_per_10f, best_lag_hours, best_lag_r
FROM fit f LEFT JOIN best b ON f.site = b.site
