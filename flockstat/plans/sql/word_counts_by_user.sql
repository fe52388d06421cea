-- Lines and letter-only words per handle with quotes deleted.
WITH f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT replace(f[1], '"', '') AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
)
SELECT handle, count(*)::BIGINT AS n_lines,
       sum(len(regexp_extract_all(replace(text, '''', ''), '[A-Za-z]+')))::BIGINT AS n_words
FROM t GROUP BY handle
