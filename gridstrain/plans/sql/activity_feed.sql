-- Per site, latest 50 distinct kept lines and latest 20 distinct alert lines.
WITH s AS (SELECT strftime(min("timestamp"), '%Y-%m-%d') AS start FROM temperature_feed),
kept AS (
    SELECT seq, site, line, contains(line, 'ALERT') AND NOT contains(substring(line, 1, 30), 'ok') AS is_alert
    FROM decision_log, s WHERE starts_with(line, '[') AND substring(line, 2, 10) >= s.start
), lines AS (
    SELECT site, line, min(seq) AS seq, bool_or(is_alert) AS is_alert FROM kept GROUP BY site, line
)
SELECT site, 'decision' AS kind, CAST(rank AS INTEGER) AS rank, seq, line FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY seq DESC) AS rank FROM lines) WHERE rank <= 50
UNION ALL
SELECT site, 'alert' AS kind, CAST(rank AS INTEGER) AS rank, seq, line FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY seq DESC) AS rank FROM lines WHERE is_alert) WHERE rank <= 20
