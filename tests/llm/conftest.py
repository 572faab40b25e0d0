"""Fixtures that make small corpora exercise the same code paths as large ones."""

import random

import pytest


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def small_batches(spark):
    """Use a small Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
