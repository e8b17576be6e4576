-- Cleaned names stored in two or more exact spellings.
WITH c AS (SELECT scientific_name, nullif(nullif(nullif(nullif(lower(trim(scientific_name, concat(chr(9), chr(10), chr(11), chr(12), chr(13), chr(28), chr(29), chr(30), chr(31), chr(32), chr(133), chr(160), chr(5760), chr(8192), chr(8193), chr(8194), chr(8195), chr(8196), chr(8197), chr(8198), chr(8199), chr(8200), chr(8201), chr(8202), chr(8232), chr(8233), chr(8239), chr(8287), chr(12288)))), ''), 'null'), 'none'), 'nan') AS cleaned_name
           FROM occurrences WHERE scientific_name IS NOT NULL)
SELECT cleaned_name, count(DISTINCT scientific_name) AS variants, count(*) AS records
FROM c WHERE cleaned_name IS NOT NULL GROUP BY cleaned_name HAVING count(DISTINCT scientific_name) >= 2
