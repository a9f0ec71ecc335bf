WITH judged AS (
    SELECT 'customer_feed' AS feed, customer_id AS id, [coalesce(tax_identifier, email)] AS second_key,
           dq_status, updated_at, source_file_name, file_row_number
    FROM judged_customers
    UNION ALL
    SELECT 'account_feed', account_id, [account_number], dq_status, updated_at, source_file_name, file_row_number
    FROM judged_accounts
    UNION ALL
    SELECT 'security_feed', security_id, [isin_code], dq_status, updated_at, source_file_name, file_row_number
    FROM judged_securities
    UNION ALL
    SELECT 'cash_feed', cash_transaction_id, [reference_number], dq_status, updated_at, source_file_name,
        file_row_number
    FROM judged_cash_transactions
    UNION ALL
    SELECT 'price_feed', price_id, [security_id, price_date::VARCHAR], dq_status, updated_at, source_file_name,
           file_row_number
    FROM judged_market_prices
), newest AS (
    SELECT * FROM judged
    QUALIFY row_number() OVER (
        PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
SELECT feed, source_file_name, file_row_number, id AS dropped_id, first_value(id) OVER rivals AS kept_id,
       dq_status AS dropped_status, first_value(dq_status) OVER rivals AS kept_status
FROM newest
WINDOW rivals AS (
    PARTITION BY feed, second_key ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
)
QUALIFY row_number() OVER rivals > 1
