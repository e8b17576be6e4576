-- Plant, animal and fungus rows per window, timestamp bounds.
WITH o AS (SELECT kingdom, epoch_us("timestamp") // 120000000 AS wid FROM occurrences WHERE "timestamp" IS NOT NULL)
SELECT make_timestamp(wid * 120000000) AS window_start, make_timestamp((wid + 1) * 120000000) AS window_end,
       count(*) FILTER (WHERE kingdom = 'plantae') AS plant_count,
       count(*) FILTER (WHERE kingdom = 'animalia') AS animal_count,
       count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_count
FROM o GROUP BY wid
