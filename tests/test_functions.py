"""Test column expressions against examples and Python references. Malformed inputs are synthetic."""

import csv
import math
import re
from datetime import date, datetime
from itertools import product
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from pedalcast.functions import cells, clock, draws, numeric, text


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, examples: dict, data_type="string") -> None:
    assert (
        dict(zip(examples, evaluate(spark, column_fn, examples, data_type))) == examples
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def reference_parse_decimal(value: str) -> float | None:
    return float(value) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value) else None


def test_decimal_number_matches_reference_on_all_short_strings(spark):
    inputs = generate_all_strings("1.,-e ", 5) + [
        "NaN",
        "Infinity",
        "+2",
        "1d",
        "0x1p3",
        "１",
    ]
    expected = [
        reference_parse_decimal(value.strip().replace(",", ".")) for value in inputs
    ]
    assert evaluate(spark, text.decimal_number, inputs) == expected


def test_grouped_number_matches_reference_on_all_short_strings(spark):
    inputs = generate_all_strings("1.,- ", 5) + ["438.310", "4.478.761", "440000,5"]
    expected = [
        reference_parse_decimal(value.strip().replace(".", "").replace(",", "."))
        for value in inputs
    ]
    assert evaluate(spark, text.grouped_number, inputs) == expected


def test_only_ascii_whitespace_is_trimmed(spark):
    examples = {
        " a b\t\r\n": "a b",
        "\xa0a": "\xa0a",
        "\x0b\x0c": None,
        "NULL": "NULL",
        None: None,
    }
    check(spark, text.clean_cell, examples)


def test_whole_number_parses_only_non_negative_int32(spark):
    examples = {
        "007": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.0": None,
        "-1": None,
    }
    check(spark, text.whole_number, examples)


def test_parses_scientific_notation(spark):
    check(
        spark,
        text.scientific_number,
        {"1e-05": 1e-5, ".5": 0.5, "nan": None, "0,5": None},
    )


def test_parse_date_accepts_only_valid_dates(spark):
    valid = {"1/2/2024": date(2024, 2, 1), " 29/02/2024 ": date(2024, 2, 29)}
    invalid = [
        "29/02/2023",
        "01/13/2024",
        "1/1/24",
        "2024-01-01",
        "1/1/0000",
        "001/1/2024",
        None,
    ]
    check(spark, clock.parse_date, valid | dict.fromkeys(invalid))


def test_hour_labels(spark):
    check(
        spark,
        clock.time_label,
        {"10:00:00": "H10", "9:05:00": "H9:", "7": "H7", None: None},
    )
    check(
        spark,
        clock.labelled_hour,
        {"H00": 0, "H24": 24, "H25": None, "H9:": None, "H7": None},
    )
    check(
        spark,
        clock.leading_hour,
        {"H00": 0, "H24": 24, "H25": None, "H9:": 9, "Hab": None},
    )
    check(spark, clock.hour_label, {0: "H00", 24: "H24", 25: None, None: None}, "int")


def test_hour_index_ignores_daylight_saving_time(spark):
    def to_timestamp(hour):
        return clock.hour_index_to_timestamp(
            clock.to_hour_index(F.lit(date(2024, 3, 31)), hour)
        )

    check(
        spark,
        to_timestamp,
        {1: datetime(2024, 3, 31, 1), 24: datetime(2024, 4, 1)},
        "int",
    )


def test_hour_bitmask_equals_sum_of_hour_bits(spark):
    flags = [[hour in (1, 5, 24) or None for hour in range(1, 25)]]
    bits = evaluate(spark, clock.hour_bit, [1, 5, 24], "int")
    actual = evaluate(
        spark, lambda _: clock.hour_bitmask("value"), flags, "array<boolean>"
    )
    assert actual == [sum(bits)]


def test_split_cells_matches_csv_module_on_valid_lines(spark):
    lines = generate_all_strings('a;"', 7)[1:]
    malformed_flags = evaluate(spark, cells.has_bad_quotes, lines)
    valid_lines = [
        line for line, is_malformed in zip(lines, malformed_flags) if not is_malformed
    ]
    expected = list(csv.reader(valid_lines, delimiter=";", strict=True))
    assert evaluate(spark, cells.split_cells, valid_lines) == expected


def test_split_cells_trims_every_field(spark):
    lines = generate_all_strings("a; \r", 5)
    expected = [[field.strip() for field in line.split(";")] for line in lines]
    assert evaluate(spark, cells.split_cells, lines) == expected


def test_detects_malformed_quoting(spark):
    valid = dict.fromkeys(["a;b", ' "a;b" ;""', '"a""b"'], False)
    malformed = dict.fromkeys(['"a', 'a"b"', '"a"b', '"a" "b"'], True)
    check(spark, cells.has_bad_quotes, valid | malformed)


def test_long_quoted_field_is_not_split(spark):
    line = '1;"' + 'x"";' * 200_000 + '"'
    assert evaluate(spark, cells.split_cells, [line]) == [["1", 'x";' * 200_000]]


def test_signal_to_noise_favors_high_and_consistent_metrics(spark):
    metrics = [[0.5, 0.5], [0.1, 0.9], [0.0], [0.5, None, math.nan], [], None]
    constant_snr = 20 * math.log10(0.5)
    varying_snr = -10 * math.log10((100 + 1 / 0.81) / 2)
    ratios = evaluate(spark, numeric.signal_to_noise, metrics, "array<double>")
    assert ratios == pytest.approx(
        [constant_snr, varying_snr, -180, constant_snr, None, None]
    )


@pytest.mark.parametrize("mean", [1.2, 11.5, 400.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    samples_df = spark.range(20_000).select(
        draws.poisson(draws.uniform("test", 1, "id"), mean)
    )
    counts = [row[0] for row in samples_df.collect()]
    assert fmean(counts) == pytest.approx(mean, abs=4 * math.sqrt(mean / len(counts)))
    assert pvariance(counts) == pytest.approx(mean, rel=0.06)


def test_uniform_samples_for_different_purposes_are_uncorrelated(spark):
    split_rand, fold_rand = (
        draws.uniform(purpose, 1, "id") for purpose in ("split", "fold")
    )
    assert (
        abs(spark.range(40_000).select(F.corr(split_rand, fold_rand)).first()[0]) < 0.02
    )
