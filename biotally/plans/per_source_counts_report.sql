-- Dated per-source report: kingdom rows and exact distinct names.
WITH o AS (
  SELECT source, kingdom, scientific_name, (epoch_us("timestamp") // 120000000) * 120000000 AS ws
  FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end, source,
       count(*) FILTER (WHERE kingdom = 'plantae') AS plant_count,
       count(*) FILTER (WHERE kingdom = 'animalia') AS animal_count,
       count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_count,
       count(DISTINCT scientific_name) AS species_count
FROM o GROUP BY ws, source
ORDER BY window_start, source
