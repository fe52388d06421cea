-- Profiles, tweeting profiles and tweets per year of the profile's Joined field.
WITH u AS (SELECT string_split(line, ',') AS f, line_no FROM user_lines),
first AS (
  SELECT f[1] AS handle, arg_min(f[len(f)], line_no) AS joined
  FROM u WHERE f[1] NOT IN ('', 'Handle') GROUP BY f[1]
), t AS (
  SELECT string_split(line, ',')[1] AS handle, count(*) AS n FROM tweet_lines GROUP BY 1
), p AS (
  SELECT year(CASE WHEN regexp_full_match(joined, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(joined AS DATE) END) AS join_year, t.n
  FROM first LEFT JOIN t ON first.handle = t.handle
)
SELECT join_year::INTEGER AS join_year, count(*)::BIGINT AS n_profiles,
       count(n)::BIGINT AS n_tweeters, coalesce(sum(n), 0)::BIGINT AS n_tweets,
       (sum(n) // nullif(count(n), 0))::BIGINT AS avg_tweets_per_tweeter
FROM p GROUP BY join_year
