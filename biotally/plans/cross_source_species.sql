-- Distinct names per window, and names seen from two or more sources.
WITH o AS (SELECT source, scientific_name, (epoch_us("timestamp") // 120000000) * 120000000 AS ws FROM occurrences
           WHERE source IS NOT NULL AND "timestamp" IS NOT NULL AND scientific_name IS NOT NULL),
n AS (SELECT ws, scientific_name, count(DISTINCT source) AS sources FROM o GROUP BY ws, scientific_name)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS species, count(*) FILTER (WHERE sources >= 2) AS shared_species
FROM n GROUP BY ws
