-- The staged reports that have a real date and hour.
SELECT *, (date - DATE '1970-01-01') * 24 + hour AS hour_no
FROM (${dated_reports})
WHERE hour BETWEEN 0 AND 23
