SELECT record_id, file_name,
    record_text SIMILAR TO '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){0,6}' AS is_sound,
    [
        if(value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
            'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, value)
        FOR value IN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ]
    ] AS fields
FROM review_csv_records
