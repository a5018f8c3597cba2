-- Four-field voter lines whose gender field is exactly F; no row when zero.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
)
SELECT 'No. of female voters are' AS label, count(*) AS n FROM recs
WHERE len(f) = 4 AND f[3] = 'F' HAVING count(*) > 0
