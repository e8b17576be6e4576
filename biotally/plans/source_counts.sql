-- Records per 2-minute window and source; a null source is its own group.
WITH o AS (SELECT source, (epoch_us("timestamp") // 120000000) * 120000000 AS ws FROM occurrences WHERE "timestamp" IS NOT NULL)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end, source, count(*) AS record_count
FROM o GROUP BY ws, source
