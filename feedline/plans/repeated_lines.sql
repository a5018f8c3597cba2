-- Non-blank lines found under at least two distinct paths.
SELECT line, count(DISTINCT path) AS n_paths, count(*) AS n
FROM raw_text
WHERE line IS NOT NULL AND regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') <> ''
GROUP BY line HAVING count(DISTINCT path) >= 2
