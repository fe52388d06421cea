-- Typed tweet table, one row per line.
WITH f AS (SELECT line_no, line, string_split(line, ',') AS f FROM tweet_lines),
t AS (
  SELECT line_no, line, f[1] AS handle,
         CASE WHEN len(f) >= 6 THEN array_to_string(f[2:len(f) - 4], '') ELSE '' END AS text,
         CASE WHEN len(f) >= 6 THEN f[len(f) - 2] WHEN len(f) >= 3 THEN f[3] END AS favs_raw
  FROM f
)
SELECT line_no, line, handle, text, favs_raw,
       CASE WHEN regexp_full_match(favs_raw, '[+-]?[0-9]+') THEN TRY_CAST(favs_raw AS INTEGER) END AS favs
FROM t
