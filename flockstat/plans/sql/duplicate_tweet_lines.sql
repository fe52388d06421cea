-- Tweet lines exported more than once.
SELECT line, count(*)::BIGINT AS n_copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM tweet_lines GROUP BY line HAVING count(*) >= 2
