SELECT 'ticket_feed' AS feed, 'TradesArchive/' AS folder,
       ['ticket_id', 'book_id', 'instrument_id', 'executed_at', 'settles_on', 'side', 'units', 'unit_price'] AS names,
       ['text', 'text', 'text', 'timestamp', 'date', 'text', 'decimal(18,4)', 'decimal(18,6)'] AS types
