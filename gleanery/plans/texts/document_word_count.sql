-- The number of uses of each word in all documents.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x{85}\pZ\x1c-\x1f]+')) AS word FROM documents)
GROUP BY word
