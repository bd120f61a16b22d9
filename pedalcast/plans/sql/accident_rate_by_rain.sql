WITH tallies AS (
    SELECT station, fecha, hora, count(*) AS accidents, sum(accidente_grave) AS severe
    FROM nearest_station
    WHERE isfinite(distance)
    GROUP BY ALL
), classes AS (
    SELECT CASE WHEN rain IS NULL THEN 'unmeasured' WHEN rain > 1e-9 THEN 'wet' ELSE 'dry' END
               AS rain_class,
           count(*) AS station_hours,
           coalesce(sum(accidents), 0)::BIGINT AS accidents,
           coalesce(sum(severe), 0)::BIGINT AS severe
    FROM hourly_weather LEFT JOIN tallies USING (station, fecha, hora)
    GROUP BY ALL
)
SELECT *, 1000 * accidents / station_hours AS per_1000_hours FROM classes
