-- The landed table re-cleaned: Unicode whitespace stripped, lower-cased,
-- empty/null/none/nan as NULL; rows left with neither field dropped.
WITH c AS (SELECT source, timezone('UTC', "timestamp") AS "timestamp", nullif(nullif(nullif(nullif(lower(trim(kingdom, concat(chr(9), chr(10), chr(11), chr(12), chr(13), chr(28), chr(29), chr(30), chr(31), chr(32), chr(133), chr(160), chr(5760), chr(8192), chr(8193), chr(8194), chr(8195), chr(8196), chr(8197), chr(8198), chr(8199), chr(8200), chr(8201), chr(8202), chr(8232), chr(8233), chr(8239), chr(8287), chr(12288)))), ''), 'null'), 'none'), 'nan') AS kingdom, nullif(nullif(nullif(nullif(lower(trim(scientific_name, concat(chr(9), chr(10), chr(11), chr(12), chr(13), chr(28), chr(29), chr(30), chr(31), chr(32), chr(133), chr(160), chr(5760), chr(8192), chr(8193), chr(8194), chr(8195), chr(8196), chr(8197), chr(8198), chr(8199), chr(8200), chr(8201), chr(8202), chr(8232), chr(8233), chr(8239), chr(8287), chr(12288)))), ''), 'null'), 'none'), 'nan') AS scientific_name
           FROM occurrences)
SELECT * FROM c WHERE kingdom IS NOT NULL OR scientific_name IS NOT NULL
