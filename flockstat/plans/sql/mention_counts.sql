-- Mentions per handle, lines mentioning it, and whether a profile has it.
WITH f AS (SELECT line_no, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line_no,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
), m AS (
  SELECT line_no, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS handle FROM t
), profiles AS (
  SELECT DISTINCT string_split(line, ',')[1] AS handle FROM user_lines
)
SELECT m.handle, count(*)::BIGINT AS n_mentions, count(DISTINCT m.line_no)::BIGINT AS n_lines,
       bool_or(p.handle IS NOT NULL) AS has_profile
FROM m LEFT JOIN profiles p ON m.handle = p.handle
GROUP BY m.handle
