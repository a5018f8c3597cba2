-- Yearly minimum over ISO-dated readings with an arrival time, leaving out and
-- counting readings more than 30 days before the greatest date of earlier arrivals.
WITH recs AS (
    SELECT arrived_at,
           CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM raw_temperatures WHERE line IS NOT NULL AND arrived_at IS NOT NULL
), usable AS (
    SELECT arrived_at, left(f[1], 4) AS year, TRY_CAST(f[3] AS INTEGER) AS t, TRY_CAST(f[1] AS DATE) AS d
    FROM recs
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND TRY_CAST(f[1] AS DATE) IS NOT NULL
), per_arrival AS (
    SELECT arrived_at, max(d) AS m FROM usable GROUP BY arrived_at
), marks AS (
    SELECT arrived_at, max(m) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM per_arrival
), flagged AS (
    SELECT u.year, u.t, coalesce(date_diff('day', u.d, k.mark) > 30, false) AS late
    FROM usable u JOIN marks k ON u.arrived_at = k.arrived_at
)
SELECT year, min(t) FILTER (WHERE NOT late) AS min_temperature,
       count(*) FILTER (WHERE NOT late) AS n_used, count(*) FILTER (WHERE late) AS n_late
FROM flagged GROUP BY year
