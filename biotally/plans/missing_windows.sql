-- Windows without rows of a source between its first and last window.
WITH p AS (SELECT DISTINCT source, epoch_us("timestamp") // 120000000 AS wid
           FROM occurrences WHERE source IS NOT NULL AND "timestamp" IS NOT NULL),
b AS (SELECT source, min(wid) AS lo, max(wid) AS hi FROM p GROUP BY source),
a AS (SELECT source, unnest(range(lo, hi + 1)) AS wid FROM b)
SELECT a.source, make_timestamp(a.wid * 120000000) AS window_start, make_timestamp((a.wid + 1) * 120000000) AS window_end
FROM a ANTI JOIN p ON a.source = p.source AND a.wid = p.wid
