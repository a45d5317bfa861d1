-- The matching pairs of rows of `qualified`.
SELECT * FROM ($measured_pairs) WHERE max_diff <= 2 AND similarity > 80
