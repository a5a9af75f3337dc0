SELECT * EXCLUDE (readings) FROM {stream_cycle_summary}
