-- Hosts whose tick totals went backwards.
WITH k AS (SELECT DISTINCT host, "timestamp", ticks FROM cpu_samples WHERE ticks IS NOT NULL),
t AS (SELECT host, "timestamp", list_sum(ticks) AS total FROM k),
r AS (SELECT host, "timestamp",
             total < lag(total) OVER (PARTITION BY host ORDER BY "timestamp", total) AS reset FROM t)
SELECT host, count(*) AS samples, count(*) FILTER (WHERE reset) AS resets,
       timezone('UTC', min("timestamp") FILTER (WHERE reset)) AS first_reset
FROM r GROUP BY host
