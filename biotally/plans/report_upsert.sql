-- The stored per-source summary equals a full recomputation.
WITH o AS (
  SELECT source, kingdom, scientific_name, epoch_us("timestamp") // 120000000 AS wid
  FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT make_timestamp(wid * 120000000) AS window_start, make_timestamp((wid + 1) * 120000000) AS window_end, source,
       count(*) FILTER (WHERE kingdom = 'plantae') AS plant_records,
       count(*) FILTER (WHERE kingdom = 'animalia') AS animal_records,
       count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_records,
       count(DISTINCT scientific_name) AS unique_species, count(*) AS total_records
FROM o GROUP BY wid, source
