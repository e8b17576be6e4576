-- CPU utilisation per host and sample from cumulative tick counters.
WITH k AS (
  SELECT DISTINCT host, "timestamp", ticks FROM cpu_samples WHERE ticks IS NOT NULL),
t AS (
  SELECT host, "timestamp", list_sum(ticks)::BIGINT AS total,
         (coalesce(ticks[4], 0) + coalesce(ticks[5], 0))::BIGINT AS idle FROM k),
d AS (
  SELECT host, "timestamp",
         total - lag(total) OVER (PARTITION BY host ORDER BY "timestamp", total) AS d_total,
         idle - lag(idle) OVER (PARTITION BY host ORDER BY "timestamp", total) AS d_idle
  FROM t),
u AS (
  SELECT host, "timestamp",
         CASE WHEN d_total = 0 THEN 0.0 ELSE
           round(CAST(100 AS DECIMAL(38, 10)) * (d_total - d_idle) / d_total, 2)::DOUBLE END AS cpu_percent
  FROM d WHERE d_total IS NOT NULL)
SELECT host, timezone('UTC', "timestamp") AS "timestamp", cpu_percent FROM u
