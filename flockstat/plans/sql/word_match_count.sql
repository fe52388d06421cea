-- Tokens of all tweet lines that contain 'go' (case-sensitive), counted once per token.
WITH tokens AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM tweet_lines
)
SELECT 'go' AS word, count(*)::BIGINT AS n
FROM tokens WHERE contains(token, 'go')
HAVING count(*) > 0
