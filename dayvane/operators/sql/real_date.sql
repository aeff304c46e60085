-- The date that year, month and day name, or null, as an expression.
CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END
