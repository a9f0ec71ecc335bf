SELECT trade_id, account_id, security_id, trade_date, settlement_date, trade_type, quantity, trade_price,
       brokerage_rate, tax_rate, exchange_fee, trade_currency, trade_status, created_at, updated_at, dq_status,
       rejection_reason
FROM kept_trades
