-- Distinct station fields of three-field temperature lines.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL
)
SELECT DISTINCT f[2] AS station FROM recs WHERE len(f) = 3
