-- Every present score cell of the wide table.
SELECT row_key, upper(name) AS qualifier, text
FROM (UNPIVOT (SELECT row_key, COLUMNS('^d_') FROM assessment_scores) ON COLUMNS('^d_') INTO NAME name VALUE text)
