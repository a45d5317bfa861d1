-- The valid attempts of the wide table.
WITH texts AS ($wide_texts)
SELECT * FROM ($judged_attempts) WHERE reason IS NULL
