SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+')) AS word FROM documents)
GROUP BY word
