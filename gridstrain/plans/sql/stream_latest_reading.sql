-- Every five-minute poll per site: the latest first-arrival, usable reading
-- of the hour before the poll (greatest time, then smallest seq), with the
-- calendar parts of the poll time.
WITH t_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, "timestamp", location ORDER BY seq) AS rn
        FROM temperature_feed) WHERE rn = 1
), clean AS (
    SELECT seq, site, "timestamp", temp_f FROM t_first WHERE temp_f IS NOT NULL AND NOT isnan(temp_f)
), polls AS (
    SELECT c.*, time_bucket(INTERVAL 5 MINUTE, c."timestamp") + k * INTERVAL 5 MINUTE AS poll_time
    FROM clean c, range(1, 13) r(k)
)
SELECT site, poll_time, arg_max("timestamp", ("timestamp", -seq)) AS reading_time,
       arg_max(temp_f, ("timestamp", -seq)) AS temp_f,
       CAST(hour(poll_time) AS INTEGER) AS hour, CAST(isodow(poll_time) - 1 AS INTEGER) AS day_of_week,
       CAST(month(poll_time) AS INTEGER) AS month
FROM polls GROUP BY site, poll_time
