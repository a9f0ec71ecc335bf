SELECT source_file_name, file_row_number, d.first_name, d.last_name, d.organization_name,
       j.first_name AS clean_first_name, j.last_name AS clean_last_name, j.organization_name AS clean_organization_name
FROM customer_feed d
JOIN (SELECT DISTINCT * FROM judged_customers) j USING (source_file_name, file_row_number)
