-- The hours more than 80 above, or below, both neighbours within three hours.
SELECT station_id, date, hour, air_temperature,
    lag(air_temperature) OVER series AS previous_value,
    lead(air_temperature) OVER series AS next_value
FROM (${hourly_highs})
WINDOW series AS (PARTITION BY station_id ORDER BY hour_no)
QUALIFY hour_no - lag(hour_no) OVER series <= 3 AND lead(hour_no) OVER series - hour_no <= 3
    AND (air_temperature::BIGINT - 80 > greatest(previous_value, next_value)
        OR air_temperature::BIGINT + 80 < least(previous_value, next_value))
