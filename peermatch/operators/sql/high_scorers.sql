-- The rows of `attempts` that pass the dimension gate and the mean limit.
SELECT * FROM ($scaled_attempts) WHERE min_dims >= 10 AND mean_score >= if(is_percent, 70, 7)
