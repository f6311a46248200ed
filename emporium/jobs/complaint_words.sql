-- Words that a greater share of the bad reviews has than of the good ones.
WITH r AS (
  SELECT DISTINCT * FROM raw_reviews WHERE review_score IN (1, 2, 4, 5)
), w AS (
  SELECT review_score < 3 AS bad,
         list_distinct(list_transform(regexp_extract_all(nfc_normalize(concat_ws(chr(10), review_comment_title, review_comment_message)), '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM r
), t AS (
  SELECT count(*) FILTER (bad) AS bad, count(*) FILTER (NOT bad) AS good FROM w WHERE len(words) > 0
), n AS (
  SELECT word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews FROM (SELECT bad, unnest(words) AS word FROM w) GROUP BY word
)
SELECT word, bad_reviews, good_reviews, coalesce(bad_reviews / nullif(bad, 0), 0) AS bad_share, coalesce(good_reviews / nullif(good, 0), 0) AS good_share
FROM n, t WHERE coalesce(bad_reviews / nullif(bad, 0), 0) > coalesce(good_reviews / nullif(good, 0), 0)
