-- Every score of a valid attempt, with the scale of its test.
WITH attempts AS ($wide_attempts)
SELECT row_key, is_percent, unnest(dimensions) AS qualifier, unnest(scores) AS score FROM ($scaled_attempts)
