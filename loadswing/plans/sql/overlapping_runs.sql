WITH spans AS {run_spans}
SELECT a.unit, a.run_number AS run_a, b.run_number AS run_b,
    greatest(a.start_time, b.start_time) AS overlap_start,
    least(a.end_time, b.end_time) AS overlap_end
FROM spans AS a JOIN spans AS b ON a.unit = b.unit AND a.run_number < b.run_number
WHERE overlap_start <= overlap_end
