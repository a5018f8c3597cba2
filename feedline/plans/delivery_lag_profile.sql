-- Deliveries and rows per whole days of lag between batch date and arrival, per landing table.
WITH d AS (
    SELECT 'raw_text' AS table_name, path, arrived_at FROM raw_text
    UNION ALL SELECT 'raw_temperatures', path, arrived_at FROM raw_temperatures
    UNION ALL SELECT 'raw_voters', path, arrived_at FROM raw_voters
    UNION ALL SELECT 'raw_reviews', path, arrived_at FROM raw_reviews
    UNION ALL SELECT 'raw_movies', path, arrived_at FROM raw_movies
), g AS (
    SELECT table_name, path, arrived_at, count(*) AS n_rows FROM d WHERE arrived_at IS NOT NULL GROUP BY 1, 2, 3
), lagged AS (
    SELECT table_name, n_rows,
           CAST(date_diff('day', TRY_CAST(split_part(path, '/', 3) || '-' || split_part(path, '/', 4) || '-' || split_part(path, '/', 5) AS DATE),
                          CAST(arrived_at AS DATE)) AS INTEGER) AS lag_days
    FROM g
)
SELECT table_name, lag_days, count(*) AS n_deliveries, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM lagged WHERE lag_days IS NOT NULL GROUP BY 1, 2
