SELECT relative_path, count(*) - count(error_field) AS good, count(error_field) AS failed,
       arg_min(error_field, file_row_number) FILTER (error_field IS NOT NULL) AS first_error
FROM parsed_records
GROUP BY relative_path
