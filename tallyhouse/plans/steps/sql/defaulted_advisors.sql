SELECT source_file_name, file_row_number, d.advisor_code,
       j.advisor_code AS clean_advisor_code
FROM account_feed d
JOIN (SELECT DISTINCT * FROM judged_accounts) j USING (source_file_name, file_row_number)
