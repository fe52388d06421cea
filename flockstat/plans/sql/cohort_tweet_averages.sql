-- Tweets per tweeting cohort user and wide-alphabet words per tweet; a handle
-- listed k times in the cohort counts its tweets k times.
WITH cohort AS (
  SELECT string_split(line, ',')[1] AS handle FROM user_lines
  WHERE contains(line, 'GA') OR contains(line, 'Georgia')
), f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
), m AS (
  SELECT t.handle, len(regexp_extract_all(replace(text, '''', ''), '[0-9A-z]+')) AS w
  FROM t JOIN cohort c ON t.handle = c.handle
)
SELECT (count(*) // nullif(count(DISTINCT handle), 0))::BIGINT AS avg_tweets_per_user,
       (sum(w) // nullif(count(*), 0))::BIGINT AS avg_words_per_tweet
FROM m
