SELECT source_file_name, file_row_number, d.phone_number,
       j.phone_number AS clean_phone_number
FROM customer_feed d
JOIN (SELECT DISTINCT * FROM judged_customers) j USING (source_file_name, file_row_number)
