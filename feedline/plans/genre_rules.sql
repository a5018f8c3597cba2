-- Rules between sets of genres and one more, from every set that occurs.
WITH RECURSIVE parts AS (
    SELECT path, "offset", arrived_at, string_split(line, ',') AS f FROM raw_movies WHERE line IS NOT NULL
), placed AS (
    SELECT *, list_position([regexp_full_match(x, '[0-9]+') FOR x IN f[2:]], true) AS place FROM parts
), films AS (
    SELECT f[place + 1] AS movie_id, array_to_string(f[:place], ',') AS title, regexp_replace(coalesce(f[place + 3], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS y,
           list_sort(list_distinct([t FOR t IN [regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR g IN string_split(coalesce(f[place + 2], ''), '|')] IF t <> ''])) AS genres
    FROM placed WHERE place > 0
    QUALIFY row_number() OVER (PARTITION BY f[place + 1] ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), tagged AS (SELECT movie_id, genres FROM films WHERE len(genres) > 0
), sets(movie_id, genres, tags, last) AS (
    SELECT movie_id, genres, []::VARCHAR[], 0 FROM tagged
    UNION ALL
    SELECT movie_id, genres, list_append(tags, genres[i]), i FROM sets, unnest(range(last + 1, len(genres) + 1)) AS next(i)
), counted AS (SELECT tags, count(*) AS n FROM sets WHERE len(tags) > 0 GROUP BY tags
), rules AS (
    SELECT [t FOR t IN tags IF t <> then_tag] AS rest, then_tag, n
    FROM (SELECT tags, n, unnest(tags) AS then_tag FROM counted WHERE len(tags) > 1)
)
SELECT array_to_string(r.rest, '|') AS if_tags, r.then_tag, r.n, r.n / total AS support, r.n / i.n AS confidence,
       r.n / i.n / (t.n / total) AS lift
FROM rules r JOIN counted i ON i.tags = r.rest JOIN counted t ON t.tags = [r.then_tag], (SELECT count(*) AS total FROM tagged)
WHERE r.n / total >= 0.001 AND r.n / i.n >= 0.3
