-- uses: parsed_review_records
SELECT file_name, count(*) FILTER (is_sound) AS loaded_records,
    count(*) FILTER (NOT is_sound) AS quarantined_records,
    count(*) FILTER (is_sound AND fields[3] SIMILAR TO ' *-?\d{1,9} *') AS scored_records,
    min(record_id) FILTER (NOT is_sound) AS first_bad_record_id
FROM parsed_review_records
GROUP BY file_name
