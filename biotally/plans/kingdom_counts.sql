-- Plant, animal and fungus rows per 2-minute window, across sources.
WITH o AS (SELECT kingdom, (epoch_us("timestamp") // 120000000) * 120000000 AS ws FROM occurrences WHERE "timestamp" IS NOT NULL)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) FILTER (WHERE kingdom = 'plantae') AS plant_count,
       count(*) FILTER (WHERE kingdom = 'animalia') AS animal_count,
       count(*) FILTER (WHERE kingdom = 'fungi') AS fungi_count
FROM o GROUP BY ws
