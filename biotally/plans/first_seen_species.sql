-- Per 2-minute window: names whose earliest landed record falls in it.
WITH f AS (SELECT scientific_name, min("timestamp") AS first_seen FROM occurrences
           WHERE "timestamp" IS NOT NULL AND scientific_name IS NOT NULL GROUP BY scientific_name),
w AS (SELECT (epoch_us(first_seen) // 120000000) * 120000000 AS ws FROM f)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS new_species
FROM w GROUP BY ws
