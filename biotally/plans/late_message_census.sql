-- Per topic partition: messages, late messages, largest lateness in ms.
WITH m AS (
  SELECT topic AS source, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM messages WHERE topic IN ('obis', 'idigbio', 'gbif'))
SELECT source, "partition", count(*) AS messages,
       count(*) FILTER (WHERE prev_max > "timestamp") AS late_messages,
       coalesce(max((epoch_us(prev_max) - epoch_us("timestamp")) // 1000) FILTER (WHERE prev_max > "timestamp"), 0)
         AS max_lateness_ms
FROM m GROUP BY source, "partition"
