-- Occurrences of every lower-cased whitespace token.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS word FROM tweet_lines)
GROUP BY word
