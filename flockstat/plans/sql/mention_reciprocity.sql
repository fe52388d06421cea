-- Pairs of handles that mention each other, with the mentions each way.
WITH f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
), m AS (
  SELECT handle AS src, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS dst
  FROM t WHERE handle <> ''
), e AS (
  SELECT src, dst, count(*)::BIGINT AS n FROM m WHERE src <> dst GROUP BY src, dst
)
SELECT a.src AS handle_a, a.dst AS handle_b, a.n AS a_mentions_b, b.n AS b_mentions_a
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < b.src
