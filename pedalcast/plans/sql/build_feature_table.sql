SELECT * EXCLUDE (has_weather) FROM features_keep_unmatched WHERE has_weather
