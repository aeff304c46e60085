-- Each state of a daily row that differs from the one before, with the period in which it held.
WITH states AS (
    SELECT *, NULL::DATE AS valid_from FROM weather
    UNION ALL
    SELECT station_id, date, ${daily_values}, snapshot_date
    FROM (${checked_lines})
    WHERE fault IS NULL
    GROUP BY station_id, date, snapshot_date
    HAVING count(hour) >= 4
), versions AS (
    SELECT * EXCLUDE (state)
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (valid_from))) AS state FROM states)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY station_id, date ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (valid_from), (row_number() OVER in_order)::INTEGER AS version_no, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY station_id, date ORDER BY valid_from NULLS FIRST)
