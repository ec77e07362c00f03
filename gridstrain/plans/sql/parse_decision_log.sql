-- Lines with the whole decision layout, read into typed columns.
WITH m AS (
    SELECT seq, site, regexp_extract(line,
        '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})\] (ALERT|ok) \| temp=([+-]?[0-9]+(?:\.[0-9]+)?)°F \| demand≈([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?)MW \| risk=([+-]?[0-9]+(?:\.[0-9]+)?) \| level=(\pL+)$',
        ['d', 'f', 't', 'm', 'r', 'l']) AS p
    FROM decision_log
)
SELECT seq, site, CAST(try_strptime(p.d, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS decision_time, p.f = 'ALERT' AS alert,
       CAST(p.t AS DOUBLE) AS temp_f, CAST(replace(p.m, ',', '') AS DOUBLE) AS predicted_demand_mw,
       CAST(p.r AS DOUBLE) AS risk_score, p.l AS risk_level
FROM m WHERE p.d <> '' AND try_strptime(p.d, '%Y-%m-%d %H:%M') IS NOT NULL
