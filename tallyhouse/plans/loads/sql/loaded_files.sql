SELECT DISTINCT feed, source_file_name FROM delivered_rows
