WITH texts AS ($wide_texts)
SELECT row_key, reason,
       if(reason = 'bad_score', dimensions[first_bad], NULL) AS bad_dimension,
       if(reason = 'bad_score', score_texts[first_bad], NULL) AS bad_text
FROM ($judged_attempts)
WHERE reason IS NOT NULL
