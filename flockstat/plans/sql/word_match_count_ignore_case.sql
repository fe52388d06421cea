-- Case-insensitive mode: lines are lower-cased, the search word is not.
WITH tokens AS (
  SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS token FROM tweet_lines
)
SELECT 'go' AS word, count(*)::BIGINT AS n
FROM tokens WHERE contains(token, 'go')
HAVING count(*) > 0
