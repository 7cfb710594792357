-- uses: converted_values
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (raw_value IS NULL) AS null_count,
    count(raw_value) FILTER (NOT is_read) AS unreadable_count,
    count(*) FILTER (is_outside) AS out_of_range_count,
    count(*) FILTER (is_read AND NOT is_outside) AS valid_count
FROM converted_values
GROUP BY ALL
