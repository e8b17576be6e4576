-- Per provider topic: messages, null values, distinct values, replays.
SELECT topic AS source, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values,
       count(*) - count(*) FILTER (WHERE value IS NULL) - count(DISTINCT value) AS repeats
FROM messages WHERE topic IN ('obis', 'idigbio', 'gbif') GROUP BY topic
