-- Every movie landing row as it is.
SELECT path, "offset", line, arrived_at FROM raw_movies
