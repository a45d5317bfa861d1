WITH attempts AS (
    SELECT *, line_id AS row_key, len(scores) AS n_dims,
           list_reduce(list_prepend(0.0::DOUBLE, scores), lambda total, score: total + score)
               / nullif(len(scores), 0) AS mean_score
    FROM ($parse_score_lines)
    WHERE status = 'ok'
), qualified AS ($high_scorers)
SELECT * EXCLUDE (salt) FROM ($result_rows)
