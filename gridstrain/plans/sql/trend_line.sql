-- Per site, the least-squares demand line at 100 even temperatures.
WITH fit AS (
    SELECT site, regr_slope(demand_mw, temp_f) AS b, regr_intercept(demand_mw, temp_f) AS a,
           min(temp_f) AS lo, max(temp_f) AS hi
    FROM hourly_history GROUP BY site HAVING max(temp_f) > min(temp_f)
)
SELECT site, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99 AS temp_f,
       a + b * (lo + i * (hi - lo) / 99) AS fitted_demand_mw
FROM fit, range(0, 100) r(i)
