-- Each feed's folder, its fields in file order, and their types.
SELECT *
FROM (VALUES
    ('customer_feed', 'Customers/',
     ['customer_id', 'customer_type', 'first_name', 'last_name', 'organization_name', 'email', 'phone_number',
      'tax_identifier', 'risk_profile', 'kyc_status', 'created_at', 'updated_at'],
     ['text', 'text', 'text', 'text', 'text', 'text', 'text', 'text', 'text', 'text', 'timestamp', 'timestamp']),
    ('account_feed', 'Accounts/',
     ['account_id', 'customer_id', 'account_number', 'account_type', 'account_status', 'base_currency',
      'opened_date', 'closed_date', 'advisor_code', 'created_at', 'updated_at'],
     ['text', 'text', 'text', 'text', 'text', 'text', 'date', 'date', 'text', 'timestamp', 'timestamp']),
    ('security_feed', 'Securities/',
     ['security_id', 'security_symbol', 'security_name', 'isin_code', 'security_type', 'asset_class',
      'exchange_code', 'currency', 'face_value', 'coupon_rate', 'maturity_date', 'created_at', 'updated_at'],
     ['text', 'text', 'text', 'text', 'text', 'text', 'text', 'text', 'decimal(18,4)', 'decimal(10,4)', 'date',
      'timestamp', 'timestamp']),
    ('trade_feed', 'Trades/',
     ['trade_id', 'account_id', 'security_id', 'trade_date', 'settlement_date', 'trade_type', 'quantity',
      'trade_price', 'brokerage_rate', 'tax_rate', 'exchange_fee', 'trade_currency', 'trade_status',
      'created_at', 'updated_at'],
     ['text', 'text', 'text', 'timestamp', 'date', 'text', 'decimal(18,4)', 'decimal(18,6)', 'decimal(10,6)',
      'decimal(10,6)', 'decimal(18,4)', 'text', 'text', 'timestamp', 'timestamp']),
    ('cash_feed', 'CashTransactions/',
     ['cash_transaction_id', 'account_id', 'transaction_date', 'transaction_type', 'amount', 'currency',
      'reference_number', 'transaction_status', 'fee_amount', 'created_at', 'updated_at'],
     ['text', 'text', 'timestamp', 'text', 'decimal(18,4)', 'text', 'text', 'text', 'decimal(18,4)',
      'timestamp', 'timestamp']),
    ('price_feed', 'MarketPrices/',
     ['price_id', 'security_id', 'price_date', 'open_price', 'high_price', 'low_price', 'close_price',
      'adjusted_close_price', 'price_currency', 'fx_rate_to_base', 'created_at', 'updated_at'],
     ['text', 'text', 'date', 'decimal(18,6)', 'decimal(18,6)', 'decimal(18,6)', 'decimal(18,6)',
      'decimal(18,6)', 'text', 'decimal(18,8)', 'timestamp', 'timestamp'])
) AS layout(feed, folder, names, types)
