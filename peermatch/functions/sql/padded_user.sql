-- An expression: `userid`, padded to nine characters.
(userid || repeat('*', 9 - length(userid)))
