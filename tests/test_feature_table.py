"""Tests for the pipeline from raw rows to the feature table, using hand-computed examples."""

import logging
from datetime import date

import pytest
from pedalcast.plans import features
from pedalcast.plans.accidents import load_accidents
from pedalcast.sources.tables import read_table
from tests.compare import get_physical_plan

NEXT_DAY = date(2024, 1, 3)
TEMPERATURES = ("temperature", "temperature_lag1", "temperature_lag2")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(features.features_keep_unmatched(spark, small_data))
    assert "In(magnitud, [81,83,89])" in plan
    assert "localizacion" not in plan
    assert "received_at" not in plan
