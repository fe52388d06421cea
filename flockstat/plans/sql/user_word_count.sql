-- Letter-only words of the user 'kettlebird' (quotes deleted from the handle).
WITH f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT replace(f[1], '"', '') AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
)
SELECT 'kettlebird' AS handle,
       sum(len(regexp_extract_all(replace(text, '''', ''), '[A-Za-z]+')))::BIGINT AS n_words
FROM t WHERE handle = 'kettlebird'
HAVING count(*) > 0
