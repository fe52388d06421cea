-- Uses, lines and distinct authors of every lower-cased #tag in tweet texts.
WITH f AS (SELECT line_no, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line_no, f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
), g AS (
  SELECT line_no, handle, unnest(regexp_extract_all(lower(text), '#([a-z0-9_]+)', 1)) AS tag FROM t
)
SELECT tag, count(*)::BIGINT AS n_uses, count(DISTINCT line_no)::BIGINT AS n_lines,
       count(DISTINCT handle)::BIGINT AS n_authors
FROM g GROUP BY tag
