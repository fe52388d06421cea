-- The ten handles with most favourites in total over rankable tweets.
WITH f AS (SELECT string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text,
         CASE WHEN len(f) >= 6 THEN f[len(f) - 2] WHEN len(f) >= 3 THEN f[3] END AS favs_raw
  FROM f
), r AS (
  SELECT handle, TRY_CAST(favs_raw AS INTEGER) AS favs FROM t
  WHERE handle <> '' AND text <> '' AND favs_raw <> '' AND handle <> 'handle'
    AND text <> 'Tweet' AND favs_raw <> 'Favs' AND regexp_full_match(favs_raw, '[+-]?[0-9]+')
)
SELECT handle, sum(favs)::BIGINT AS total_favs, count(*)::BIGINT AS n_tweets
FROM r WHERE favs IS NOT NULL
GROUP BY handle ORDER BY total_favs DESC, handle LIMIT 10
