-- The staged reports that have a real date.
SELECT *, ${real_date} AS date
FROM observations
WHERE date IS NOT NULL
