-- Per site, distinct lines with a non-whitespace character.
SELECT site, line, min(seq) AS first_seq, count(*) AS occurrences
FROM decision_log WHERE regexp_matches(line, '[^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
GROUP BY site, line
