-- The newest record of each review id, the review as written after the second comma.
WITH whole AS (
    SELECT *, regexp_extract(line, '^([0-9]+),([^,]*),', ['review_id', 'user_id']) AS f
    FROM raw_reviews WHERE regexp_matches(line, '^[0-9]+,[^,]*,')
)
SELECT f.review_id AS review_id, f.user_id AS user_id,
       substr(line, length(f.review_id) + length(f.user_id) + 3) AS review, arrived_at
FROM whole
QUALIFY row_number() OVER (PARTITION BY f.review_id ORDER BY arrived_at DESC NULLS LAST, path DESC, "offset" DESC) = 1
