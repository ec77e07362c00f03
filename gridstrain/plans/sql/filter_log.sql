-- Lines dated on or after the first day of the live temperature feed.
WITH s AS (SELECT strftime(min("timestamp"), '%Y-%m-%d') AS start FROM temperature_feed)
SELECT seq, site, line, contains(line, 'ALERT') AND NOT contains(substring(line, 1, 30), 'ok') AS is_alert
FROM decision_log, s
WHERE starts_with(line, '[') AND substring(line, 2, 10) >= s.start
