-- The summary split per active registered source, numbered in report order.
WITH o AS (
  SELECT source, kingdom, scientific_name, (epoch_us("timestamp") // 120000000) * 120000000 AS ws
  FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (
  SELECT ws, strftime(make_timestamp(ws), '%H:%M') AS window_start, strftime(make_timestamp(ws + 120000000), '%H:%M') AS window_end, source,
         count(*) FILTER (WHERE kingdom = 'plantae') AS plant_records,
         count(*) FILTER (WHERE kingdom = 'animalia') AS animal_records,
         count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_records,
         count(DISTINCT scientific_name) AS unique_species, count(*) AS total_records
  FROM o GROUP BY ws, source)
SELECT r.source AS file_source,
       CAST(row_number() OVER (PARTITION BY r.source ORDER BY s.window_start, s.ws) AS INTEGER) AS row_no,
       s.window_start, s.window_end, s.plant_records, s.animal_records, s.fungi_records, s.unique_species,
       s.total_records
FROM source_registry r JOIN s ON s.source = r.source WHERE r.active
