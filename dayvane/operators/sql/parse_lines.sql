-- The good raw lines, typed.
SELECT * EXCLUDE (value, date, fault) FROM (${checked_lines}) WHERE fault IS NULL
