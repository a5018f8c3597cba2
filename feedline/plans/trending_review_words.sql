-- Words whose share of a year's reviews rose most over the year before.
WITH whole AS (
    SELECT *, regexp_extract(line, '^([0-9]+),([^,]*),', ['review_id', 'user_id']) AS f
    FROM raw_reviews WHERE regexp_matches(line, '^[0-9]+,[^,]*,')
), records AS (
    SELECT CAST(split_part(path, '/', 3) AS INTEGER) AS year, substr(line, length(f.review_id) + length(f.user_id) + 3) AS review
    FROM whole
    QUALIFY row_number() OVER (PARTITION BY f.review_id ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
), totals AS (SELECT year, count(*) AS total FROM records GROUP BY year),
words AS (
    SELECT year, unnest(list_distinct([trim(w, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') FOR w IN regexp_split_to_array(lower(review), '[ \t\n\x0B\f\r]+')])) AS word
    FROM records
), used AS (SELECT year, word, count(*) AS n FROM words WHERE word <> '' GROUP BY year, word),
compared AS (
    SELECT u.year, u.word, u.n, coalesce(b.n, 0) AS n_before, t.total AS a, p.total AS b, (u.n + n_before) / (a + p.total) AS p
    FROM used u JOIN totals t USING (year) JOIN totals p ON p.year = u.year - 1
    LEFT JOIN used b ON b.year = u.year - 1 AND b.word = u.word
), scored AS (
    SELECT *, round(CASE WHEN p = 1 THEN 0 ELSE (n / a - n_before / b) / sqrt(p * (1 - p) * (1 / a + 1 / b)) END, 9) AS score FROM compared
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_before, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
