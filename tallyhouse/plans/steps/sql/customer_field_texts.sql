SELECT texts[1] AS customer_id,
       texts[2] AS customer_type,
       texts[3] AS first_name,
       texts[4] AS last_name,
       texts[5] AS organization_name,
       texts[6] AS email,
       texts[7] AS phone_number,
       texts[8] AS tax_identifier,
       texts[9] AS risk_profile,
       texts[10] AS kyc_status,
       texts[11] AS created_at,
       texts[12] AS updated_at,
       relative_path, file_row_number
FROM parsed_records
WHERE feed = 'customer_feed'
