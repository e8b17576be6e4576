-- Records and records per second per 2-minute window and source.
WITH o AS (SELECT source, (epoch_us("timestamp") // 120000000) * 120000000 AS ws FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end, source,
       count(*) AS records, count(*) / 120.0 AS records_per_second
FROM o GROUP BY ws, source
