-- Each record's trimmed, de-duplicated, byte-sorted tags joined with '|'.
WITH recs AS (
    SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_movies WHERE line IS NOT NULL
)
SELECT f[1] AS title, f[2] AS movie_id,
       array_to_string(list_sort(list_distinct(
           [regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(f[3], '|')])), '|') AS tags
FROM recs WHERE len(f) >= 3
