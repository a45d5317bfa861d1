WITH texts AS ($decode_raw_rows),
     attempts AS (SELECT * FROM ($judged_attempts) WHERE reason IS NULL),
     qualified AS ($high_scorers)
SELECT * EXCLUDE (salt) FROM ($result_rows)
