-- uses: converted_values
SELECT table_name, column_name, order_id, raw_value
FROM converted_values
WHERE raw_value IS NOT NULL AND NOT is_read
