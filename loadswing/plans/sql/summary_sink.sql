SELECT * RENAME (readings AS event_rows) FROM {stream_cycle_summary}
