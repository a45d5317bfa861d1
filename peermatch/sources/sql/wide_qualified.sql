-- The attempts of the wide table that enter the comparison.
WITH attempts AS ($wide_attempts)
SELECT * FROM ($high_scorers)
