-- Each distinct observed hour's demand on the 0-100 strain scale with its level.
WITH h AS (SELECT DISTINCT site, "timestamp", demand_mw FROM hourly_history),
k AS (
    SELECT h.*,
           coalesce(nullif(CASE WHEN isnan(c.p50) THEN NULL ELSE c.p50 END, 0), 10000) AS p50,
           coalesce(nullif(CASE WHEN isnan(c.p75) THEN NULL ELSE c.p75 END, 0), 15000) AS p75,
           coalesce(nullif(CASE WHEN isnan(c.p90) THEN NULL ELSE c.p90 END, 0), 20000) AS p90,
           coalesce(nullif(CASE WHEN isnan(c.p95) THEN NULL ELSE c.p95 END, 0), 25000) AS p95
    FROM h LEFT JOIN risk_calibration c ON h.site = c.site
), s AS (
    SELECT *, CASE
        WHEN demand_mw IS NULL THEN NULL
        WHEN demand_mw < p50 THEN greatest(0, 30 * CASE WHEN p50 > 0 THEN demand_mw / p50 ELSE 0 END)
        WHEN demand_mw < p75 THEN 30 + 30 * CASE WHEN p75 - p50 > 0 THEN (demand_mw - p50) / (p75 - p50) ELSE 0 END
        WHEN demand_mw < p90 THEN 60 + 20 * CASE WHEN p90 - p75 > 0 THEN (demand_mw - p75) / (p90 - p75) ELSE 0 END
        WHEN demand_mw < p95 THEN 80 + 10 * CASE WHEN p95 - p90 > 0 THEN (demand_mw - p90) / (p95 - p90) ELSE 0 END
        ELSE least(100, 90 + 50 * (demand_mw - p95) / greatest(p95, 1)) END AS score
    FROM k
)
SELECT site, "timestamp", demand_mw, round(score, 1) AS risk_score,
       CASE WHEN score IS NULL THEN NULL WHEN score < 50 THEN 'normal' WHEN score < 70 THEN 'elevated'
            WHEN score < 85 THEN 'high' ELSE 'critical' END AS risk_level
FROM s
