WITH cells AS ($scaled_cells)
SELECT is_percent, a.qualifier AS qualifier_a, b.qualifier AS qualifier_b, count(*) AS n_attempts,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN round(corr(a.score, b.score), 9) END AS correlation
FROM cells a JOIN cells b USING (row_key, is_percent)
WHERE a.qualifier < b.qualifier
GROUP BY is_percent, qualifier_a, qualifier_b
HAVING count(*) >= 30
