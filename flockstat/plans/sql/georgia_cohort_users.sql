-- Profile lines containing GA or Georgia anywhere.
SELECT line_no, string_split(line, ',')[1] AS handle, line
FROM user_lines
WHERE contains(line, 'GA') OR contains(line, 'Georgia')
