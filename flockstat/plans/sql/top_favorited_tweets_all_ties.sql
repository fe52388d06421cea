-- The first ten rankable lines by favourites (ties by line, then line_no),
-- paired with every user line whose first field occurs in them.
WITH f AS (SELECT line_no, line, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line_no, line, f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text,
         CASE WHEN len(f) >= 6 THEN f[len(f) - 2] WHEN len(f) >= 3 THEN f[3] END AS favs_raw
  FROM f
), r AS (
  SELECT line_no, line, TRY_CAST(favs_raw AS INTEGER) AS favs FROM t
  WHERE handle <> '' AND text <> '' AND favs_raw <> '' AND handle <> 'handle'
    AND text <> 'Tweet' AND favs_raw <> 'Favs' AND regexp_full_match(favs_raw, '[+-]?[0-9]+')
), top AS (
  SELECT line_no, line, favs FROM r WHERE favs IS NOT NULL
  ORDER BY favs DESC, line DESC, line_no LIMIT 10
)
SELECT u.line AS user_line, top.line AS tweet_line, top.line_no AS tweet_line_no, top.favs
FROM user_lines u JOIN top ON contains(top.line, string_split(u.line, ',')[1])
