-- The ten 2-minute windows with the most rows.
WITH c AS (SELECT (epoch_us("timestamp") // 120000000) * 120000000 AS ws, count(*) AS records FROM occurrences WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, ws) AS INTEGER) AS rank,
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start, strftime(make_timestamp(ws + 120000000), '%Y-%m-%d %H:%M:%S') AS window_end, records
FROM c ORDER BY records DESC, ws LIMIT 10
