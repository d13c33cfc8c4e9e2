"""Check histogram-based forest training against an exhaustive split search. The readings are synthetic."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from wearlens.runtime import materialize, releasing_shuffles


def readings(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS reading_id",
        "id % 40 AS rpm",
        "int(pmod(hash(id), 25) < abs(id % 40 - 15)) AS machine_failure",
    )


def test_releasing_shuffles_restores_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with releasing_shuffles(spark):
        with releasing_shuffles(spark):
            pass
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key, None) is None
    spark.conf.set(conf_key, "false")
    try:
        with releasing_shuffles(spark):
            assert spark.conf.get(conf_key) == "false"
        assert spark.conf.get(conf_key, None) == "false"
    finally:
        spark.conf.unset(conf_key)
