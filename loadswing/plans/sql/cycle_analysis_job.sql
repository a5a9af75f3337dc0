WITH load_readings AS {exported_readings}
SELECT * FROM {summary_sink}
