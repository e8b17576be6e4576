-- Flagship summary: per 2-minute window and source, kingdom rows, exact
-- distinct names and all rows, HH:mm labels, ordered by label then source.
WITH o AS (
  SELECT source, kingdom, scientific_name, (epoch_us("timestamp") // 120000000) * 120000000 AS ws
  FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT strftime(make_timestamp(ws), '%H:%M') AS window_start, strftime(make_timestamp(ws + 120000000), '%H:%M') AS window_end, source,
       count(*) FILTER (WHERE kingdom = 'plantae') AS plant_records,
       count(*) FILTER (WHERE kingdom = 'animalia') AS animal_records,
       count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_records,
       count(DISTINCT scientific_name) AS unique_species,
       count(*) AS total_records
FROM o GROUP BY ws, source
ORDER BY window_start, source, ws
