-- Rows, distinct rows and exact repeats per source (null source included).
WITH d AS (SELECT source, "timestamp", kingdom, scientific_name, count(*) AS n
           FROM occurrences GROUP BY ALL)
SELECT source, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeats
FROM d GROUP BY source
