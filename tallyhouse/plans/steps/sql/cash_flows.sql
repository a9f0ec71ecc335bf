SELECT reference_number, transaction_type,
       TRY_CAST(amount::DECIMAL(38, 4) - fee_amount AS DECIMAL(18, 4)) AS net_cash_amount,
       CASE WHEN transaction_type IN ('DEPOSIT', 'DIVIDEND') THEN amount
            WHEN transaction_type IN ('WITHDRAWAL', 'FEE') THEN -amount ELSE 0 END AS signed_cash_flow
FROM valid_cash_transactions
