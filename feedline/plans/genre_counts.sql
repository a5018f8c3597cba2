-- Records carrying each non-empty trimmed tag, once per record.
WITH recs AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
), tagged AS (
    SELECT rid,
           unnest([regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(f[3], '|')]) AS tag
    FROM recs WHERE len(f) >= 3
)
SELECT tag, count(DISTINCT rid) AS n FROM tagged WHERE tag <> '' GROUP BY tag
