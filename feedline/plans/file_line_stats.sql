-- Per path, over its newest delivery: lines, NULL lines, blank lines, tokens, longest line.
WITH newest AS (SELECT path, max(arrived_at) AS a FROM raw_text GROUP BY path),
snap AS (
    SELECT DISTINCT r.path, r."offset", r.line
    FROM raw_text r JOIN newest m ON r.path = m.path AND r.arrived_at IS NOT DISTINCT FROM m.a
), t AS (
    SELECT path, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS body FROM snap
)
SELECT path,
       count(*) AS n_lines,
       count(*) FILTER (WHERE line IS NULL) AS n_null,
       count(*) FILTER (WHERE line IS NOT NULL AND body = '') AS n_blank,
       CAST(coalesce(sum(CASE WHEN line IS NULL THEN 0
                              WHEN line <> '' AND body = '' THEN 0
                              ELSE len(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+')) END), 0) AS BIGINT) AS n_tokens,
       CAST(max(length(line)) AS INTEGER) AS max_chars
FROM t GROUP BY path
