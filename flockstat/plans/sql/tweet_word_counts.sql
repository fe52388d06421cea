-- Words of every tweet line under the letter and the wide alphabet.
WITH f AS (
  SELECT line_no, string_split(line, ',') AS f FROM tweet_lines
), t AS (
  SELECT line_no, f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
)
SELECT line_no, handle,
       len(regexp_extract_all(replace(text, '''', ''), '[A-Za-z]+'))::INTEGER AS words_letters,
       len(regexp_extract_all(replace(text, '''', ''), '[0-9A-z]+'))::INTEGER AS words_wide
FROM t
