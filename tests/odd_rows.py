"""Synthetic edge-case rows for testing the jobs, many of them deliberately malformed."""

import math
from datetime import date

from tests.rows import LATE_ARRIVAL, accident, feature_row, run, sheet, station

# Stations far from those in the small dataset: two share coordinates and a third ties on distance.
WEST = 900_001
TWIN = 900_002
EAST = 900_003
UNPLACED = -5

STATIONS = [
    station(WEST, "1000", "1000,0", t_83=" x "),
    station(TWIN, " 1000.0", "+1000", vv_81="X", p_89="XX"),
    station(EAST, "3000", "1000", t_83="X"),
    station(UNPLACED, "1.000,5", None, t_83="X"),
]

ACCIDENTS = [
    accident("tie", "2.000", "1.000"),
    accident("tie", "2000,0", "1000", injury="004", distrito="\N{BICYCLE}"),
    accident(" tie\t", "2000", "1000", injury="3", distrito="\N{FULLWIDTH TILDE}"),
    accident("", "1000", "1000", sexo="NULL"),
    accident("  ", "1000", "1001", hora=None),
    accident("midnight", "1000", "1000", fecha="3/1/2024", hora="00:10:00"),
    accident("last hour", "1000", "1000", hora="24:00:00"),
    accident("unpadded", "1000", "1000", hora="2:05:00"),
    accident("too late", "1000", "1000", hora="25:00:00"),
    accident(
        "wide digits", "１０", "1000", injury="３", hora="０２:00", fecha="０２/01/2024"
    ),
    accident("no day", "1000", "1000", fecha="29/02/2023"),
    accident("year zero", "1000", "1000", fecha="01/01/0000"),
    accident("first day", "1000", "1000", fecha="1/1/0001", hora="00:00:00"),
    accident("reform", "1000", "1000", fecha="10/10/1582"),
    accident("last day", "1000", "1000", fecha="31/12/9999", hora="23:00:00"),
    accident("nowhere", "NaN", "1e3"),
    accident("negative", "-5,5", "-0"),
    accident("silent hour", "1000", "1000", hora="07:00:00"),
]

LATER_ACCIDENTS = [
    accident("negative", "1000", "1000", hora="09:00:00", received_at=LATE_ARRIVAL),
    accident(
        "last hour",
        "1000",
        "1000",
        injury="4",
        hora="24:00:00",
        received_at=LATE_ARRIVAL,
    ),
    accident("newcomer", "2999", "1000", received_at=LATE_ARRIVAL),
]

SHEETS = [
    sheet(
        WEST, {1: "1,5", 2: " 2.5\r", 3: "NaN", 4: "1e1", 5: ".5", 6: "5.", 24: "-99.9"}
    ),
    sheet(WEST, {1: "1.5", 2: "3", 8: "0", 10: "7"}, v10="v", v02=" V ", v20="V"),
    sheet(WEST, {8: "-0", 11: "4d", 12: "0x10", 13: "1 0"}, received_at=LATE_ARRIVAL),
    sheet(WEST, {2: "0.2"}, magnitud=89),
    sheet(WEST, {2: "5"}, magnitud=7),
    sheet(WEST, {2: "5"}, magnitud=None),
    sheet(WEST, {1: "8"}, day=date(1, 1, 1)),
    sheet(WEST, {2: "9"}, day=date(1582, 10, 10), received_at=LATE_ARRIVAL),
    sheet(WEST, {1: "6", 3: "7"}, day=date(2024, 3, 31)),
    sheet(WEST, {23: "10"}, day=date(9999, 12, 31)),
    sheet(WEST, {}, day=date(2024, 1, 5)),
    sheet(WEST, {2: "5"}, ano=10_000),
    sheet(WEST, {2: "5"}, ano=2**31 - 1, mes=-1),
    sheet(WEST, {2: "5"}, dia=None),
    sheet(None, {2: "5"}),
    sheet(EAST, {2: "20", 7: "21"}),
    sheet(EAST, {1: "19"}, received_at=LATE_ARRIVAL),
    sheet(UNPLACED, {2: "30"}),
]

FILES = {
    "accidents/odd.csv": [
        "﻿ HORA ;Num_Expediente;hora;lesividad;tipo_lesividad;extra\r",
        '10:00;"a;""b"" ";11:00;;leve;\r',
        '10:00;"open;;;;',
        '10:00;in"side;;;;',
        '10:00;"closed"text;;;;',
        " \t",
        "too;few",
        ";;;;;;",
        ";;;;;",
        '"HORA";Num_Expediente;hora;lesividad;tipo_lesividad;extra',
        '10:00;"' + 'long ""; ' * 5000 + '";;;;',
    ],
    "accidents/blank header.csv": ["", "a"],
    "accidents/only header.csv": ['"broken'],
    "weather/odd.csv": ["ESTACION;ano;H24;v24;MES", "007;99999999999;1,5;v;+1"],
    "stations/odd.csv": ["P (89);CODIGO;T (83);ESTACION", 'x;1.0;X;"O""Neill; 1"'],
    "other/file.csv": ["a;b", "1;2"],
}

METRICS = [
    None,
    [],
    [math.nan],
    [None, 0.5],
    [0.0, -1.0, 0.3],
    [math.inf, 0.2],
    [0.1, 0.2, 0.3],
]

RUNS = [
    *(run(f"odd-{n}", metrics, experiment_id=-1) for n, metrics in enumerate(METRICS)),
    run(
        "odd-tie",
        [0.3, 0.2, 0.1],
        experiment_id=-1,
        reg_param="1e-05",
        elastic_net_param="half",
    ),
    run("odd-texts", [0.4], "GBT", experiment_id=-1, max_depth="5.0", max_iter="12"),
    run(
        "odd-factors",
        [0.4],
        "GBT",
        experiment_id=-2,
        desbalanceo=None,
        categorica="ohe",
    ),
    run("odd-model", [0.9], "SVM", experiment_id=-2),
    run("odd-status", [0.9], experiment_id=-3, status="success"),
]

BACKUPS = [
    run("kept", [0.5], experiment_id=-9),
    run("kept", [0.5], experiment_id=-9),
    run("kept", [0.5, None], experiment_id=-9),
    run("tuned", [0.5], experiment_id=-9, best_params={"reg_param": 0.5}),
    run("shadowed", [0.5], experiment_id=-3),
]

SCORE_COLUMNS = ("experiment_id", "modelo", "accidente_grave", "score")
SCORES = [
    (-1, "LR", 1, 0.5),
    (-1, "LR", 0, 0.5),
    (-1, "LR", 1, 0.0),
    (-1, "LR", 0, -0.0),
    (-1, "LR", 1, math.inf),
    (-1, "GBT", 1, 7.0),
    (-1, "GBT", 0, 3.0),
    (-2, "GBT", 0, 0.9),
    (-3, "LR", 1, math.nan),
    (-4, "SVM", 1, 0.9),
]

TABLES = {
    "stations": STATIONS,
    "accidents_old": ACCIDENTS,
    "accidents_new": ACCIDENTS[:2] + LATER_ACCIDENTS,
    "weather_sheets": SHEETS + SHEETS[:1],
    "source_lines": [
        {"file_name": name, "line_no": 5 + 2 * index, "line": line}
        for name, lines in FILES.items()
        for index, line in enumerate(lines)
    ],
    "study_accidents": [
        feature_row("not a number", 1, temperature=math.nan, distrito=None, hora=None),
        feature_row("endless", 0, wind=math.inf, rain_lag2=-math.inf, sexo="only here"),
        feature_row("missing", 1, rain=None, sexo=""),
        feature_row("wide", 0, sexo="\N{FULLWIDTH TILDE}", distrito=" padded "),
        feature_row(
            "beyond", 0, sexo="\N{BICYCLE}", distrito="x" * 40_000, tipo_accidente=None
        ),
    ],
    "experiment_runs": RUNS,
    "run_backups": BACKUPS,
    "model_scores": [
        dict(zip(SCORE_COLUMNS, row), num_expediente="odd") for row in SCORES
    ],
}
