SELECT source_file_name, file_row_number, trade_id, dq_status, rejection_reason FROM judged_trades
