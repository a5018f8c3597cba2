-- Records holding each unordered pair of distinct non-empty tags.
WITH recs AS (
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
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM tagged a JOIN tagged b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
