-- An expression: the salt of `tenantid`, or null if it has none.
CASE WHEN regexp_full_match(left(tenantid, 6), '[0-9]+') THEN printf('%03d', left(tenantid, 6)::INTEGER % 256) END
