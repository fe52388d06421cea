-- First profile line (smallest line_no) of every handle, 'Handle' headers dropped.
WITH u AS (SELECT string_split(line, ',')[1] AS handle, line_no, line FROM user_lines)
SELECT handle, min(line_no) AS line_no, arg_min(line, line_no) AS line
FROM u WHERE handle <> 'Handle'
GROUP BY handle
