-- Per site in (requested_at, seq) order, each request once: admitted when the
-- site has a known channel and nothing was admitted before or the last
-- admitted request is at least the cooldown old; suppressed requests report
-- the minutes left.
WITH RECURSIVE settings AS (
    SELECT site, CAST(coalesce(cooldown_minutes, 60) AS BIGINT) AS cooldown,
           CASE WHEN channels IS NULL OR len(channels) = 0 THEN true
                ELSE list_has_any(channels, ['log', 'slack']) END AS admits
    FROM sites
), requests AS (
    SELECT DISTINCT seq, site, requested_at FROM alert_requests
), ordered AS (
    SELECT r.seq, r.site, r.requested_at, CAST(coalesce(s.cooldown, 60) AS BIGINT) AS cooldown, coalesce(s.admits, true) AS admits,
           row_number() OVER (PARTITION BY r.site ORDER BY r.requested_at, r.seq) AS rn
    FROM requests r LEFT JOIN settings s ON r.site = s.site
), fold AS (
    SELECT site, rn, seq, requested_at, admits AS admitted,
           CASE WHEN admits THEN requested_at END AS last_sent, CAST(NULL AS DOUBLE) AS minutes_remaining
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.site, o.rn, o.seq, o.requested_at,
           o.admits AND (o.cooldown = 0 OR f.last_sent IS NULL
               OR epoch_us(o.requested_at) - epoch_us(f.last_sent) >= o.cooldown * 60000000) AS admitted,
           CASE WHEN o.admits AND (o.cooldown = 0 OR f.last_sent IS NULL
               OR epoch_us(o.requested_at) - epoch_us(f.last_sent) >= o.cooldown * 60000000)
                THEN o.requested_at ELSE f.last_sent END AS last_sent,
           CASE WHEN o.admits AND NOT (o.cooldown = 0 OR f.last_sent IS NULL
               OR epoch_us(o.requested_at) - epoch_us(f.last_sent) >= o.cooldown * 60000000)
                THEN o.cooldown - (epoch_us(o.requested_at) - epoch_us(f.last_sent)) / 60000000.0 END
               AS minutes_remaining
    FROM fold f JOIN ordered o ON o.site = f.site AND o.rn = f.rn + 1
)
SELECT seq, site, requested_at, admitted, minutes_remaining FROM fold
