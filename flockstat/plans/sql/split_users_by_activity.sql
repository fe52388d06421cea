-- Tweet count and concatenated profile lines per handle, bucketed around 10.
WITH f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text
  FROM f
), counts AS (
  SELECT handle, count(*) AS n FROM t
  WHERE handle NOT IN ('', 'Handle') AND text <> '' GROUP BY handle
), u AS (
  SELECT string_split(line, ',')[1] AS handle, line FROM user_lines
), details AS (
  SELECT handle, string_agg(line, '' ORDER BY line) AS details FROM u
  WHERE handle NOT IN ('', 'Handle') GROUP BY handle
), j AS (
  SELECT coalesce(c.handle, d.handle) AS handle, coalesce(d.details, '') AS details,
         coalesce(c.n, 0)::BIGINT AS tweet_count
  FROM counts c FULL OUTER JOIN details d ON c.handle = d.handle
)
SELECT handle, details, tweet_count,
       CASE WHEN tweet_count > 10 THEN 'abovetentweets' ELSE 'belowtentweets' END AS bucket
FROM j WHERE tweet_count <> 10
