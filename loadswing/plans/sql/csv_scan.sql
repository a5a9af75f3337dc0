SELECT local_time, unit, run_number, mwsel FROM {csv_ingest}
