"""Generic DataFrame operators, independent of the accident and weather data."""
