-- The surrogate key is any unique number and is left out.
SELECT trade_id FROM valid_trades
