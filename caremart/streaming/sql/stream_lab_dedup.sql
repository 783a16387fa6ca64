SELECT DISTINCT * EXCLUDE (row_id, store_time) FROM lab_events
