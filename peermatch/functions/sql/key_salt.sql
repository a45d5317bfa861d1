-- An expression: the salt that `row_key` starts with, or null.
CASE WHEN regexp_matches(row_key, '^[0-9]{3}_') AND left(row_key, 3) <= '255' THEN left(row_key, 3) END
