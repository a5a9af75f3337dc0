WITH signal AS {placed_readings}
SELECT * FROM {graded_signal}
