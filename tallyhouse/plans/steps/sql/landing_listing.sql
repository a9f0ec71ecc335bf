SELECT relative_path, source_file_name, feed, landing_time FROM landing_files
