SELECT now.* EXCLUDE (moment),
       one.temperature AS temperature_lag1, one.wind AS wind_lag1, one.rain AS rain_lag1,
       two.temperature AS temperature_lag2, two.wind AS wind_lag2, two.rain AS rain_lag2
FROM measured_hours now
LEFT JOIN measured_hours one ON one.station = now.station AND one.moment = now.moment - to_hours(1)
LEFT JOIN measured_hours two ON two.station = now.station AND two.moment = now.moment - to_hours(2)
