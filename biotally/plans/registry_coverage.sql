-- Per registered provider: active flag, messages, landed records, fetches.
SELECT r.source, r.active,
       coalesce(m.n, 0) AS messages, coalesce(o.n, 0) AS records, coalesce(p.n, 0) AS fetches
FROM source_registry r
LEFT JOIN (SELECT topic, count(*) AS n FROM messages GROUP BY topic) m ON m.topic = r.topic
LEFT JOIN (SELECT source, count(*) AS n FROM occurrences GROUP BY source) o ON o.source = r.source
LEFT JOIN (SELECT source, count(*) AS n FROM api_pages GROUP BY source) p ON p.source = r.source
