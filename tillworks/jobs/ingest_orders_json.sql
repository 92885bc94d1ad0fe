-- uses: stream_order_files_to_bronze
SELECT * EXCLUDE (file_id, landed_at) FROM stream_order_files_to_bronze
