-- Four-field voter lines per exact gender value.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
)
SELECT f[3] AS gender, count(*) AS n FROM recs WHERE len(f) = 4 GROUP BY 1
