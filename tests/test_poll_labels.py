"""Rows of incomplete polls get back the checkpoint whose series they continue."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import poll_labels
from waitline.plans import maintenance

LABELS = ["West", "East", "Bridge"]
NOON = dt.datetime(2025, 3, 3, 12)


@pytest.fixture()
def label(spark, work_dir):
    """Store polls of a collapsed name, (minute, waits in order), and name them."""

    def run(polls, pre_check=lambda wait: None):
        rows = [("DEN", "All", NOON + dt.timedelta(minutes=m), w, pre_check(w)) for m, waits in polls for w in waits]
        rows.append(("DEN", "Other", NOON, 1, None))
        df = spark.createDataFrame(rows, "airport string, checkpoint string, datetime timestamp_ntz, wait_time int, wait_time_pre_check int")
        df = df.withColumns({"time": F.col("datetime"), "date": F.to_date("datetime"), "timezone": F.lit("America/Denver")})
        df.coalesce(1).select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in schemas.READINGS.fields]).write.parquet(os.path.join(work_dir, "readings.parquet"))
        out = maintenance.label_incomplete_polls(spark, work_dir, "DEN", "All", LABELS)
        assert out.count() == len(rows) and out.where("checkpoint = 'Other'").count() == 1
        return lambda minute: {r["wait_time"]: r["checkpoint"] for r in out.where(F.col("checkpoint") != "Other").where(
            F.col("datetime") == F.lit(NOON + dt.timedelta(minutes=minute))).collect()}

    return run


def test_rows_continue_their_series(label):
    # Made-up waits: 10, 30 and 5 minutes, then the first two change places.
    calm = [(m, [10 + m % 2, 30 + m % 3, 5]) for m in range(0, 60, 3)]
    swapped = [(m, [30 + m % 2, 10 + m % 3, 5]) for m in range(240, 300, 3)]
    at = label([*calm, (31, [10, 30]), (32, [30, 5]), (34, [11]), *swapped, (271, [31, 5]), (272, [10, 5])])
    assert at(30) == {10: "West", 30: "East", 5: "Bridge"}
    assert at(31) == {10: "West", 30: "East"} and at(32) == {30: "East", 5: "Bridge"} and at(34) == {11: "West"}
    assert at(271) == {31: "West", 5: "Bridge"} and at(272) == {10: "East", 5: "Bridge"}


def test_doubtful_polls_keep_their_name(label):
    at = label([*[(m, [10, 10, 10 + m % 2]) for m in range(0, 60, 3)], (31, [10]), (32, [7, 8, 9, 10])])
    assert at(31) == {10: "All"}
    assert set(at(32).values()) == {"All"}  # more rows than checkpoints


def test_a_lane_that_only_some_checkpoints_report_tells_them_apart(label):
    at = label([*[(m, [10, 11, 12]) for m in range(0, 90, 3)], (31, [12])], pre_check=lambda w: 4 if w == 12 else None)
    assert at(31) == {12: "Bridge"}


def test_without_complete_polls_nothing_is_named(label):
    assert label([(0, [10, 30]), (3, [10])])(0) == {10: "All", 30: "All"}


def test_no_poll_reads_the_rest_of_its_series(spark):
    values = spark.createDataFrame([], "label int, lane int, airport string, at long, y double, usual double, known boolean")
    plan = poll_labels._with_expected(values)._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
