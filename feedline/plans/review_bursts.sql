-- Each user's reviews by first arrival, parted where more than a week lies between two.
WITH whole AS (
    SELECT *, regexp_extract(line, '^([0-9]+),([^,]*),', ['review_id', 'user_id']) AS f
    FROM raw_reviews WHERE regexp_matches(line, '^[0-9]+,[^,]*,')
), firsts AS (
    SELECT f.user_id AS user_id, arrived_at FROM whole WHERE arrived_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.review_id ORDER BY arrived_at, path, "offset") = 1
), opened AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at) + INTERVAL 7 DAYS, true) AS opens
    FROM firsts WHERE user_id <> ''
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY arrived_at) AS burst FROM opened
)
SELECT user_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n FROM numbered GROUP BY user_id, burst
