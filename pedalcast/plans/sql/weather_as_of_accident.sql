WITH timed AS (
    SELECT num_expediente, station, fecha + to_hours(try_cast(substr(hora, 2) AS INT)) AS moment
    FROM nearest_station
    WHERE fecha IS NOT NULL AND regexp_full_match(hora, 'H([01][0-9]|2[0-4])')
), temperatures AS (
    SELECT * FROM measured_hours WHERE temperature IS NOT NULL
)
SELECT num_expediente, a.station, temperature, date_diff('hour', t.moment, a.moment) AS age_hours
FROM timed a ASOF LEFT JOIN temperatures t ON a.station = t.station AND a.moment >= t.moment
