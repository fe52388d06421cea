-- Lines whose last PostHistoryTypeId value is exactly '1' (Question) or '2'
-- (Response); an empty value of a line's last pair counts as absent.
WITH p AS (
  SELECT regexp_extract_all(line, '[^\s=<"]+="[^"]*"') AS pairs FROM post_history_lines
), q AS (
  SELECT CASE WHEN len(pairs) > 0 AND suffix(pairs[len(pairs)], '=""')
              THEN pairs[1:len(pairs) - 1] ELSE pairs END AS pairs FROM p
), v AS (
  SELECT list_filter(pairs, lambda x: starts_with(x, 'PostHistoryTypeId="')) AS m FROM q
), l AS (
  SELECT CASE regexp_extract(m[len(m)], '="(.*)"$', 1)
           WHEN '1' THEN 'Question' WHEN '2' THEN 'Response' END AS label
  FROM v WHERE len(m) > 0
)
SELECT label, count(*)::BIGINT AS n FROM l WHERE label IS NOT NULL GROUP BY label
