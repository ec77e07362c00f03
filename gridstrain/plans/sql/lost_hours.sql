-- Runs of hours without both a usable temperature and a usable demand, per site.
WITH t AS (
    SELECT site, date_trunc('hour', "timestamp") AS h, count(DISTINCT seq) AS n FROM temperature_feed GROUP BY ALL
), d AS (
    SELECT site, date_trunc('hour', "timestamp") AS h, count(DISTINCT seq) AS n FROM demand_feed GROUP BY ALL
), good_t AS (
    SELECT DISTINCT site, date_trunc('hour', "timestamp") AS h FROM (
        SELECT * FROM temperature_feed QUALIFY row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) = 1)
    WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
), good_d AS (
    SELECT DISTINCT site, date_trunc('hour', "timestamp") AS h FROM (
        SELECT * FROM demand_feed QUALIFY row_number() OVER (PARTITION BY site, "timestamp", region ORDER BY seq) = 1)
    WHERE demand_mw > 0 AND NOT isnan(demand_mw)
), reach AS (
    SELECT min(h) AS a, max(h) AS b FROM (SELECT h FROM t UNION ALL SELECT h FROM d)
), every AS (
    SELECT site, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS h
    FROM (SELECT site FROM sites UNION SELECT site FROM t UNION SELECT site FROM d), reach
), lost AS (
    SELECT e.site, e.h, CASE WHEN gt.h IS NULL AND gd.h IS NULL THEN 'both' WHEN gt.h IS NULL THEN 'temperature' ELSE 'demand' END AS missing,
           CASE WHEN gt.h IS NULL THEN coalesce(t.n, 0) ELSE 0 END + CASE WHEN gd.h IS NULL THEN coalesce(d.n, 0) ELSE 0 END AS n
    FROM every e LEFT JOIN good_t gt ON gt.site = e.site AND gt.h = e.h LEFT JOIN good_d gd ON gd.site = e.site AND gd.h = e.h
    LEFT JOIN t ON t.site = e.site AND t.h = e.h LEFT JOIN d ON d.site = e.site AND d.h = e.h
    WHERE gt.h IS NULL OR gd.h IS NULL
), runs AS (
    SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY site, missing ORDER BY h) AS run FROM lost
)
SELECT site, missing, min(h) AS start_hour, max(h) AS end_hour, count(*) AS n_hours, CAST(sum(n) AS BIGINT) AS unusable_rows
FROM runs GROUP BY site, missing, run
