SELECT trade_id, load_date, change_type FROM trade_merge_replay
