-- Each non-empty trimmed tag with the smallest tag reachable through shared records.
WITH RECURSIVE recs AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
), tagged AS (
    SELECT DISTINCT rid, tag FROM (
        SELECT rid,
               unnest([regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(f[3], '|')]) AS tag
        FROM recs WHERE len(f) >= 3)
    WHERE tag <> ''
), edges AS (
    SELECT DISTINCT a.tag AS src, b.tag AS dst FROM tagged a JOIN tagged b ON a.rid = b.rid
), reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS tag, min(dst) AS component FROM reach GROUP BY src
