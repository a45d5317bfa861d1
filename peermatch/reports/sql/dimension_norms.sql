SELECT is_percent, qualifier, count(*) AS n_scores, avg(score) AS mean_score, stddev_samp(score) AS stddev_score,
       min(score) AS min_score, median(score) AS median_score, max(score) AS max_score
FROM ($scaled_cells)
GROUP BY ALL
