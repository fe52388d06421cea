-- <row lines with at least one attribute per history type; missing or unmatched
-- codes share the row with a null type.
WITH p AS (
  SELECT regexp_extract_all(line, '[^\s=<"]+="[^"]*"') AS pairs FROM post_history_lines
  WHERE regexp_matches(line, '^\s*<row')
), q AS (
  SELECT CASE WHEN len(pairs) > 0 AND suffix(pairs[len(pairs)], '=""')
              THEN pairs[1:len(pairs) - 1] ELSE pairs END AS pairs FROM p
), v AS (
  SELECT list_filter(pairs, lambda x: starts_with(x, 'PostHistoryTypeId="')) AS m FROM q
  WHERE len(pairs) > 0
), c AS (
  SELECT CASE WHEN len(m) > 0 THEN regexp_extract(m[len(m)], '="(.*)"$', 1) END AS code FROM v
)
SELECT t.type_id::INTEGER AS type_id, t.name, count(*)::BIGINT AS n
FROM c LEFT JOIN history_types t ON c.code = CAST(t.type_id AS VARCHAR)
GROUP BY t.type_id, t.name
