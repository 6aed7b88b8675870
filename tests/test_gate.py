import math

import pytest
from pyspark.sql import functions as F

from tests.support import at, frame
from wattlake.errors import QualityGateError
from wattlake.operators.gate import QualityGate
from wattlake.schemas import READING_SCHEMA


def make_hundred_readings(spark, *edge_case_rows):
    return frame(
        spark,
        READING_SCHEMA,
        [
            *edge_case_rows,
            *((f"M{i}", "Hall", 1.0, at()) for i in range(100 - len(edge_case_rows))),
        ],
    )


@pytest.mark.parametrize(
    "odd, verdict, failure_cases",
    [
        ([("X", "Hall", 1.0, None)] * 5, "passed", 0),
        ([("X", "Hall", 1.0, None)] * 6, "too_many_nulls", 0),
        ([("X", "Hall", math.nan, at())] * 6, "too_many_nulls", 6),
        ([("X", None, 1.0, at())], "bad_values", 1),
        ([("", "Hall", 0.0, at())], "bad_values", 2),
        ([(None, None, None, None)], "bad_values", 3),
        ([(" ", "", math.inf, at())], "passed", 0),
    ],
)
def test_reports_verdict_and_failure_count(spark, odd, verdict, failure_cases):
    report = QualityGate().report(make_hundred_readings(spark, *odd)).first()
    assert (report.row_count, report.verdict, report.failure_cases) == (
        100,
        verdict,
        failure_cases,
    )


def test_row_count_check_takes_precedence(spark):
    with pytest.raises(QualityGateError, match="too_few_rows: 100 rows where 101"):
        QualityGate(min_rows=101).enforce(
            make_hundred_readings(spark, *[(None, None, None, None)] * 50)
        )


def test_error_includes_failed_checks_and_examples(spark):
    with pytest.raises(
        QualityGateError, match="bad_values: 2 failure case"
    ) as exc_info:
        QualityGate().enforce(make_hundred_readings(spark, ("", "Hall", -8.0, at())))
    failed_checks = {
        (case.column_name, case.failed_check) for case in exc_info.value.examples
    }
    assert failed_checks == {
        ("meter_id", "min_length"),
        ("consumption_kwh", "greater_than_zero"),
    }


def test_duplicate_meter_ids_only_log_warning(spark, caplog):
    assert (
        QualityGate()
        .enforce(make_hundred_readings(spark, *[("M1", "Hall", 1.0, at(1))] * 3))
        .duplicate_meter_ids
        == 3
    )
    assert "3 of 100 rows repeat a meter id" in caplog.text


def test_rejects_missing_and_mistyped_columns(spark):
    invalid_df = (
        make_hundred_readings(spark)
        .drop("building")
        .withColumn("consumption_kwh", F.lit("18.5"))
    )
    with pytest.raises(
        QualityGateError,
        match="building must be string but is absent; consumption_kwh must be double",
    ):
        QualityGate().enforce(invalid_df)
