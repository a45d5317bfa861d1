-- An expression: the number in `similarity_text`, or null if that is malformed.
CASE WHEN regexp_full_match(similarity_text, '[0-9]+(\.[0-9]+)?%') THEN rtrim(similarity_text, '%')::DOUBLE END
