-- Per site and poll, replacements of the chosen reading that arrived after the poll.
WITH clean AS (
    SELECT * FROM (SELECT * FROM temperature_feed QUALIFY row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) = 1)
    WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
), seen AS (
    SELECT site, seq, "timestamp", received_at, time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE * step AS poll_time
    FROM clean, (SELECT unnest(range(1, 13)) AS step)
), chosen AS (
    SELECT *, max("timestamp") OVER (PARTITION BY site, poll_time ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM seen WHERE poll_time <= "timestamp" + INTERVAL 1 HOUR
)
SELECT site, poll_time, count(*) FILTER (received_at > poll_time AND before IS NOT NULL) AS revisions,
       bool_or(received_at > poll_time AND before IS NULL) AS filled_late, arg_max(received_at, "timestamp") AS settled_at
FROM chosen WHERE before IS NULL OR "timestamp" > before GROUP BY site, poll_time
