-- Rows, distinct users, questions and answers per UTC day of a strict
-- CreationDate (1-3 fraction digits, a real calendar time).
WITH p AS (
  SELECT regexp_extract_all(line, '[^\s=<"]+="[^"]*"') AS pairs FROM post_history_lines
), q AS (
  SELECT CASE WHEN len(pairs) > 0 AND suffix(pairs[len(pairs)], '=""')
              THEN pairs[1:len(pairs) - 1] ELSE pairs END AS pairs FROM p
), a AS (
  SELECT list_filter(pairs, lambda x: starts_with(x, 'CreationDate="')) AS d,
         list_filter(pairs, lambda x: starts_with(x, 'UserId="')) AS u,
         list_filter(pairs, lambda x: starts_with(x, 'PostHistoryTypeId="')) AS t
  FROM q
), v AS (
  SELECT CASE WHEN len(d) > 0 THEN regexp_extract(d[len(d)], '="(.*)"$', 1) END AS created,
         CASE WHEN len(u) > 0 THEN regexp_extract(u[len(u)], '="(.*)"$', 1) END AS user_id,
         CASE WHEN len(t) > 0 THEN regexp_extract(t[len(t)], '="(.*)"$', 1) END AS code
  FROM a
), ts AS (
  SELECT TRY_CAST(created AS TIMESTAMP) AS ts, user_id, code FROM v
  WHERE regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}')
)
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT user_id)::BIGINT AS n_users,
       count(*) FILTER (WHERE code = '1')::BIGINT AS n_questions,
       count(*) FILTER (WHERE code = '2')::BIGINT AS n_responses
FROM ts WHERE ts IS NOT NULL GROUP BY day
