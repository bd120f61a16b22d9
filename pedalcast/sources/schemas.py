"""Input table schemas, defined as mappings from column names to Spark types."""

from collections.abc import Mapping

from pedalcast.domain import CASE, CATEGORICAL_COLUMNS, LABEL, WEATHER_FEATURES
from pedalcast.functions.clock import HOURS_PER_DAY

Schema = Mapping[str, str]

# The columns of an accident file, in file order.
ACCIDENT_COLUMNS = (
    "num_expediente",
    "fecha",
    "hora",
    "localizacion",
    "numero",
    "cod_distrito",
    "distrito",
    "tipo_accidente",
    "estado_meteorologico",
    "tipo_vehiculo",
    "tipo_persona",
    "rango_edad",
    "sexo",
    "cod_lesividad",
    "lesividad",
    "coordenada_x_utm",
    "coordenada_y_utm",
    "positiva_alcohol",
    "positiva_droga",
)

# Name of the lesividad column in the old accident schema.
OLD_INJURY_COLUMN = "tipo_lesividad"

# Maps each measurement code (magnitud) to its sensor flag column in the station registry.
SENSOR_COLUMNS = {
    81: "vv_81",
    82: "dv_82",
    83: "t_83",
    86: "hr_86",
    87: "pb_87",
    88: "rs_88",
    89: "p_89",
}

# Lowercase header aliases for columns whose file header can differ from the column name.
HEADER_ALIASES = {
    "estado_meteorologico": ("estado_meteorologico", "estado_meteorológico"),
    "vv_81": ("vv (81)",),
    "dv_82": ("dv (82)",),
    "t_83": ("t (83)",),
    "hr_86": ("hr (86)",),
    "pb_87": ("pb (87)",),
    "rs_88": ("rs (88)",),
    "p_89": ("p (89)",),
}

VALUE_COLUMNS = tuple(f"h{hour:02}" for hour in range(1, HOURS_PER_DAY + 1))
FLAG_COLUMNS = tuple(f"v{hour:02}" for hour in range(1, HOURS_PER_DAY + 1))

ARRIVAL_SCHEMA: Schema = {"received_at": "timestamp_ntz"}

NEW_ACCIDENT_SCHEMA: Schema = dict.fromkeys(ACCIDENT_COLUMNS, "string")
OLD_ACCIDENT_SCHEMA: Schema = {
    OLD_INJURY_COLUMN if name == "lesividad" else name: "string"
    for name in ACCIDENT_COLUMNS
}

STATION_SCHEMA: Schema = {
    "codigo": "bigint",
    "codigo_corto": "bigint",
    "estacion": "string",
    "direccion": "string",
    "longitud_etrs89": "string",
    "latitud_etrs89": "string",
    **dict.fromkeys(SENSOR_COLUMNS.values(), "string"),
    "coordenada_x_etrs89": "string",
    "coordenada_y_etrs89": "string",
}

SHEET_SCHEMA: Schema = {
    "estacion": "bigint",
    "magnitud": "int",
    "ano": "int",
    "mes": "int",
    "dia": "int",
    **dict.fromkeys(VALUE_COLUMNS + FLAG_COLUMNS, "string"),
}

FEATURE_SCHEMA: Schema = {
    CASE: "string",
    LABEL: "int",
    **dict.fromkeys(WEATHER_FEATURES, "double"),
    "hora": "string",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
