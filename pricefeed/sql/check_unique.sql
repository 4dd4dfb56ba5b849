-- Repeated silver ids and repeated vendors of the field map.
SELECT 'product_price' AS check_table, 'id' AS check_column, CAST(id AS VARCHAR) AS value, count(*) AS occurrences
FROM product_price WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'vendor_field_map', 'vendor', vendor, count(*)
FROM vendor_field_map WHERE vendor IS NOT NULL GROUP BY vendor HAVING count(*) > 1
