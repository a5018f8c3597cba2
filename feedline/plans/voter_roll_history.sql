-- Each change of a voter's well-formed record, valid from its arrival to the next change.
WITH recs AS (
    SELECT path, "offset", arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_voters WHERE line IS NOT NULL
), ok AS (
    SELECT DISTINCT f[1] AS voter_id, f[2] AS name, f[3] AS gender, f[4] AS age, arrived_at, path, "offset"
    FROM recs WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+')
), ordered AS (
    SELECT *, lag(name) OVER w AS pn, lag(gender) OVER w AS pg, lag(age) OVER w AS pa, row_number() OVER w AS rn
    FROM ok WINDOW w AS (PARTITION BY voter_id ORDER BY arrived_at ASC NULLS FIRST, path, "offset")
), changed AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR pn IS DISTINCT FROM name OR pg IS DISTINCT FROM gender OR pa IS DISTINCT FROM age
)
SELECT voter_id, name, gender, age, arrived_at AS valid_from,
       lead(arrived_at) OVER w2 AS valid_to,
       row_number() OVER (PARTITION BY voter_id ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) = 1 AS is_current
FROM changed WINDOW w2 AS (PARTITION BY voter_id ORDER BY arrived_at ASC NULLS FIRST, path, "offset")
