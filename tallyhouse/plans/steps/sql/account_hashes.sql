SELECT source_file_name, file_row_number, account_id,
       md5(account_id || '|' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%g')
           || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g')) AS silver_hash,
       md5(concat(account_id, '|', customer_id, '|', account_number, '|', account_status, '|', base_currency))
           AS gold_hash
FROM judged_accounts
