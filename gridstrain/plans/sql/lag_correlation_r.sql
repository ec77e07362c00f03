-- Per site and row lag: pairs and rounded correlation (the p-value is checked apart).
WITH lagged AS (
    SELECT site, demand_mw,
           lag(temp_f, 0) OVER w AS t0, lag(temp_f, 1) OVER w AS t1, lag(temp_f, 2) OVER w AS t2,
           lag(temp_f, 3) OVER w AS t3, lag(temp_f, 6) OVER w AS t6, lag(temp_f, 12) OVER w AS t12,
           lag(temp_f, 24) OVER w AS t24
    FROM hourly_history WINDOW w AS (PARTITION BY site ORDER BY "timestamp")
), pairs AS (
    UNPIVOT lagged ON t0 AS '0', t1 AS '1', t2 AS '2', t3 AS '3', t6 AS '6', t12 AS '12', t24 AS '24'
    INTO NAME lag_name VALUE t
)
SELECT site, CAST(lag_name AS INTEGER) AS lag_hours, regr_count(demand_mw, t) AS n_pairs,
       round(regr_sxy(demand_mw, t) / nullif(sqrt(regr_sxx(demand_mw, t) * regr_syy(demand_mw, t)), 0), 4) AS pearson_r
FROM pairs GROUP BY ALL HAVING regr_count(demand_mw, t) >= 20
