-- Per site, logged decisions against the demand observed in their hour.
WITH d AS (
    SELECT site, regexp_extract(line,
        '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})\] (ALERT|ok) \| temp=[+-]?[0-9]+(?:\.[0-9]+)?°F \| demand≈([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?)MW \| risk=[+-]?[0-9]+(?:\.[0-9]+)? \| level=\pL+$',
        ['d', 'f', 'm']) AS p
    FROM (SELECT DISTINCT site, line FROM decision_log)
), decided AS (
    SELECT site, date_trunc('hour', try_strptime(p.d, '%Y-%m-%d %H:%M')) AS h, p.f = 'ALERT' AS alert, CAST(replace(p.m, ',', '') AS DOUBLE) AS predicted
    FROM d WHERE p.d <> '' AND try_strptime(p.d, '%Y-%m-%d %H:%M') IS NOT NULL
), first_values AS (
    SELECT * FROM demand_feed QUALIFY row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) = 1
), observed AS (
    SELECT site, date_trunc('hour', "timestamp") AS h, avg(demand_mw) AS mw FROM first_values
    WHERE demand_mw > 0 AND NOT isnan(demand_mw) AND region_source IS DISTINCT FROM 'TOTAL_fallback' GROUP BY ALL
), k AS (
    SELECT d.site, d.alert, d.predicted - o.mw AS off, o.mw, coalesce(CASE WHEN isnan(s.alert_threshold) THEN NULL ELSE s.alert_threshold END, 70) AS threshold,
           coalesce(nullif(CASE WHEN isnan(c.p50) THEN NULL ELSE c.p50 END, 0), 10000) AS p50,
           coalesce(nullif(CASE WHEN isnan(c.p75) THEN NULL ELSE c.p75 END, 0), 15000) AS p75,
           coalesce(nullif(CASE WHEN isnan(c.p90) THEN NULL ELSE c.p90 END, 0), 20000) AS p90,
           coalesce(nullif(CASE WHEN isnan(c.p95) THEN NULL ELSE c.p95 END, 0), 25000) AS p95
    FROM decided d LEFT JOIN observed o ON o.site = d.site AND o.h = d.h
    LEFT JOIN risk_calibration c ON c.site = d.site LEFT JOIN sites s ON s.site = d.site
), judged AS (
    SELECT *, round(CASE
        WHEN mw IS NULL THEN NULL
        WHEN mw < p50 THEN 30 * mw / p50
        WHEN mw < p75 THEN 30 + 30 * (mw - p50) / (p75 - p50)
        WHEN mw < p90 THEN 60 + 20 * (mw - p75) / (p90 - p75)
        WHEN mw < p95 THEN 80 + 10 * (mw - p90) / (p95 - p90)
        ELSE least(100, 90 + 50 * (mw - p95) / greatest(p95, 1)) END, 1) >= threshold AS strained
    FROM k
)
SELECT site, count(*) AS n_decisions, count(mw) AS n_observed, avg(off) AS bias_mw, avg(abs(off)) AS mae_mw,
       count(*) FILTER (alert AND strained) AS hits, count(*) FILTER (alert AND NOT strained) AS false_alarms,
       count(*) FILTER (NOT alert AND strained) AS misses
FROM judged GROUP BY site
