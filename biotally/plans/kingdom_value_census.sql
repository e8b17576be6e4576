-- Rows per source and stored kingdom, and whether kingdom reports count it.
SELECT source, kingdom, count(*) AS records, coalesce(kingdom IN ('plantae', 'animalia', 'fungi'), false) AS counted
FROM occurrences GROUP BY source, kingdom
