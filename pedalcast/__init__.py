"""Join cycling accidents with hourly weather and analyse the drivers of accident severity."""

__version__ = "0.2.0"
