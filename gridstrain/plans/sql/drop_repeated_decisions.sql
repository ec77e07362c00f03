-- Per site by seq, lines that differ from the line just before.
SELECT seq, site, line FROM (
    SELECT *, lag(line) OVER (PARTITION BY site ORDER BY seq) AS prev FROM decision_log)
WHERE prev IS NULL OR prev <> line
