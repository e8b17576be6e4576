-- Exact distinct names per window and source with timestamp bounds.
WITH o AS (SELECT source, scientific_name, epoch_us("timestamp") // 120000000 AS wid
           FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT make_timestamp(wid * 120000000) AS window_start, make_timestamp((wid + 1) * 120000000) AS window_end, source,
       count(DISTINCT scientific_name) AS unique_species
FROM o GROUP BY wid, source
