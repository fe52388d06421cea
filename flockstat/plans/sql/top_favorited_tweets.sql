-- One line (the greatest) for each of the ten greatest distinct favourite
-- counts, paired with every user line whose first field occurs in it.
WITH f AS (SELECT line, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line, f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text,
         CASE WHEN len(f) >= 6 THEN f[len(f) - 2] WHEN len(f) >= 3 THEN f[3] END AS favs_raw
  FROM f
), r AS (
  SELECT line, TRY_CAST(favs_raw AS INTEGER) AS favs FROM t
  WHERE handle <> '' AND text <> '' AND favs_raw <> '' AND handle <> 'handle'
    AND text <> 'Tweet' AND favs_raw <> 'Favs' AND regexp_full_match(favs_raw, '[+-]?[0-9]+')
), top AS (
  SELECT favs, max(line) AS tweet_line FROM r WHERE favs IS NOT NULL
  GROUP BY favs ORDER BY favs DESC LIMIT 10
)
SELECT u.line AS user_line, top.tweet_line, top.favs
FROM user_lines u JOIN top ON contains(top.tweet_line, string_split(u.line, ',')[1])
