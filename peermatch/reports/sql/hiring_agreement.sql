WITH qualified AS (
    SELECT * FROM ($wide_qualified) JOIN hiring_labels USING (row_key) WHERE hired IS NOT NULL
), pairs AS (
    SELECT a.is_percent, max_diff, similarity, a.hired = b.hired AS agrees,
           avg(agrees::INTEGER) OVER (PARTITION BY a.tenant_id, a.test_id) AS chance
    FROM ($measured_pairs)
    JOIN qualified a ON a.row_key = row_key_a
    JOIN qualified b ON b.row_key = row_key_b
)
SELECT is_percent, floor(round(similarity, 9))::INTEGER AS band, count(*) AS n_pairs,
       count(*) FILTER (agrees) AS n_agreeing, sum(chance) AS n_by_chance
FROM pairs
WHERE max_diff <= 2
GROUP BY ALL
