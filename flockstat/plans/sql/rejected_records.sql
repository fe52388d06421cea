-- Malformed lines of the three exports with their reasons.
WITH tf AS (SELECT line_no, line, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line_no, line, len(f) AS n,
         CASE WHEN len(f) >= 6 THEN f[len(f) - 2] WHEN len(f) >= 3 THEN f[3] END AS favs_raw
  FROM tf
), uf AS (SELECT line_no, line, string_split(line, ',') AS f FROM user_lines),
u AS (
  SELECT line_no, line, len(f) AS n,
         CASE WHEN len(f) >= 4 THEN f[len(f) - 3] || f[len(f) - 2] END AS loc
  FROM uf
), p AS (
  SELECT line_no, line, regexp_extract_all(line, '[^\s=<"]+="[^"]*"') AS raw_pairs FROM post_history_lines
), q AS (
  SELECT line_no, line, raw_pairs,
         CASE WHEN len(raw_pairs) > 0 AND suffix(raw_pairs[len(raw_pairs)], '=""')
              THEN raw_pairs[1:len(raw_pairs) - 1] ELSE raw_pairs END AS pairs FROM p
), d AS (
  SELECT line_no, line, raw_pairs,
         list_filter(pairs, lambda x: starts_with(x, 'CreationDate="')) AS cd FROM q
)
SELECT 'tweets' AS source, line_no, line, 'short_tweet_line' AS reason FROM t WHERE n < 3
UNION ALL
SELECT 'tweets', line_no, line, 'bad_favs' FROM t
WHERE favs_raw IS NOT NULL AND favs_raw NOT IN ('', 'Favs')
  AND NOT (regexp_full_match(favs_raw, '[+-]?[0-9]+') AND TRY_CAST(favs_raw AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'users', line_no, line, 'short_user_line' FROM u WHERE n < 4
UNION ALL
SELECT 'users', line_no, line, 'bad_escape' FROM u
WHERE contains(loc, '\')
  AND list_contains(regexp_extract_all(loc, '(?s)\\u[0-9a-fA-F]{4}|\\.?|[^\\]+'), '\u')
UNION ALL
SELECT 'posts', line_no, line, 'malformed_xml' FROM d
WHERE regexp_matches(line, '^[\x{0}-\x{20}]*<row') AND len(raw_pairs) = 0
UNION ALL
SELECT 'posts', line_no, line, 'bad_timestamp' FROM d
WHERE len(cd) > 0 AND (
  NOT regexp_full_match(regexp_extract(cd[len(cd)], '="(.*)"$', 1),
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}')
  OR TRY_CAST(regexp_extract(cd[len(cd)], '="(.*)"$', 1) AS TIMESTAMP) IS NULL)
