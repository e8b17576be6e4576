-- Records per window and source (null source its own group), timestamp bounds.
WITH o AS (SELECT source, epoch_us("timestamp") // 120000000 AS wid FROM occurrences WHERE "timestamp" IS NOT NULL)
SELECT make_timestamp(wid * 120000000) AS window_start, make_timestamp((wid + 1) * 120000000) AS window_end, source,
       count(*) AS record_count
FROM o GROUP BY wid, source
