-- Silver vendors without a field map, and drift kinds outside the two known ones.
SELECT 'product_price' AS check_table, 'vendor' AS check_column, vendor AS value, count(*) AS occurrences
FROM product_price
WHERE vendor IS NOT NULL AND vendor NOT IN (SELECT vendor FROM vendor_field_map)
GROUP BY vendor
UNION ALL
SELECT 'schema_drift_log', 'kind', kind, count(*)
FROM schema_drift_log WHERE kind IS NOT NULL AND kind NOT IN ('new_field', 'type_change')
GROUP BY kind
