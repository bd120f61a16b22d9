"""Column names and codes shared by all jobs."""

CASE = "num_expediente"
LABEL = "accidente_grave"

# Random seed for all splits, samples, searches and models.
SEED = 101

# Fraction of accidents held out for testing, and number of cross-validation folds on the rest.
TEST_FRACTION = 0.2
NUM_FOLDS = 3

# Injury codes that define a severe accident: 3 is serious, 4 is fatal.
SEVERE_INJURY_CODES = (3, 4)

# Placeholder for missing categorical values.
UNKNOWN = "Desconocido"

# Magnitude code of each measure on a weather sheet.
MAGNITUDE_CODES = {
    "wind": 81,
    "wind_direction": 82,
    "temperature": 83,
    "humidity": 86,
    "pressure": 87,
    "radiation": 88,
    "rain": 89,
}

# Weather features of an accident: the current and two previous readings of each measure.
MEASURES = ("temperature", "wind", "rain")
LAG_SUFFIXES = ("", "_lag1", "_lag2")
WEATHER_FEATURES = tuple(
    measure + suffix for suffix in LAG_SUFFIXES for measure in MEASURES
)

# Categorical columns of the feature table, plus two that are present only in some deliveries.
CATEGORICAL_COLUMNS = (
    "tipo_accidente",
    "distrito",
    "sexo",
    "estado_meteorologico",
    "positiva_alcohol",
    "positiva_droga",
    "tipo_persona",
)
OPTIONAL_CATEGORICAL_COLUMNS = ("tipo_vehículo", "edad")

# Categorical columns that may be used as model inputs.
CATEGORICAL_FEATURES = ("tipo_accidente", "distrito", "sexo", "estado_meteorologico")
