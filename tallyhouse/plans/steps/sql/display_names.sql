SELECT source_file_name, file_row_number, customer_id, customer_type,
       if(customer_type = 'INDIVIDUAL', first_name || ' ' || last_name, coalesce(organization_name, 'UNKNOWN'))
           AS customer_display_name
FROM judged_customers
