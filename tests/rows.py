"""Builders for test input rows. All names, locations and case numbers are synthetic."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from pedalcast.domain import CATEGORICAL_COLUMNS, WEATHER_FEATURES

EARLY_ARRIVAL = datetime(2024, 1, 10)
LATE_ARRIVAL = datetime(2024, 2, 10)
DAY = date(2024, 1, 2)

ARRIVAL_SCHEMA = {"received_at": "timestamp_ntz"}


def accident(case_id, x="0", y="0", injury="1", **cells) -> dict:
    return {
        "num_expediente": case_id,
        "fecha": "02/01/2024",
        "hora": "02:30:00",
        "cod_lesividad": injury,
        "coordenada_x_utm": x,
        "coordenada_y_utm": y,
        "received_at": EARLY_ARRIVAL,
        **cells,
    }


def station(station_code, x="0", y="0", **cells) -> dict:
    return {
        "codigo": 9000 + station_code,
        "codigo_corto": station_code,
        "coordenada_x_etrs89": x,
        "coordenada_y_etrs89": y,
        **cells,
    }


def sheet(
    station_code, readings: dict[int, object], magnitud=83, day=DAY, **cells
) -> dict:
    """Build a daily weather row with each given hourly reading flagged as valid."""
    return {
        "estacion": station_code,
        "magnitud": magnitud,
        "ano": day.year,
        "mes": day.month,
        "dia": day.day,
        **{f"h{hour:02}": str(value) for hour, value in readings.items()},
        **{f"v{hour:02}": "V" for hour in readings},
        "received_at": EARLY_ARRIVAL,
        **cells,
    }


def feature_row(case_id, label=0, **cells) -> dict:
    return {
        "num_expediente": case_id,
        "accidente_grave": label,
        **dict.fromkeys(WEATHER_FEATURES, 0.0),
        "hora": "H12",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "usual"),
        **cells,
    }


def make_rain_correlated_rows() -> list[dict]:
    """Generate feature rows whose severity depends strongly on rain and weakly on sex."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        rain = rng.choice([0.0] * 5 + [1.0, 2.0, 3.0])
        sex = rng.choice(["Hombre", "Mujer", None])
        odds = math.exp(-3.5 + 1.5 * rain + 0.7 * (sex == "Hombre"))
        wind = 1.0 if i % 50 else None
        weather = {"rain": rain, "temperature": rng.randint(0, 20), "wind": wind}
        label = int(rng.random() < odds / (1 + odds))
        rows.append(feature_row(f"case {i}", label, sexo=sex, **weather))
    return rows


def run(run_id, metrics, modelo="LR", **cells) -> dict:
    return {
        "run_id": run_id,
        "experiment_id": 1,
        "started_at": EARLY_ARRIVAL,
        "status": "SUCCESS",
        "modelo": modelo,
        "desbalanceo": "Weights",
        "categorica": "OHE",
        "temporal": "t=0",
        "fold_metrics": metrics,
        **cells,
    }
