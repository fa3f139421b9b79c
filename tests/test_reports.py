"""Time of turns on small rows built by hand."""

from conftest import rows
from traceframe.plans.reports import time_split

SPAN = "begins bigint, ends bigint"


def test_overlapping_runs_count_once(spark):
    turns = spark.createDataFrame([
        ("s", "f", 1, 0, 100), ("s", "f", 2, 100, 200), ("s", "f", 3, 300, 250), ("s", "f", 4, None, 400), ("t", "g", 1, 0, 50)],
        f"session_id string, file_path string, turn_key bigint, {SPAN}")
    tools = spark.createDataFrame([
        ("f", 1, -10, 20, False), ("f", 1, 10, 40, True), ("f", 1, 15, 30, True), ("f", 1, 60, 55, False), ("f", 1, None, 90, False),
        ("f", 2, 150, 160, False), ("f", 2, 150, 160, False), ("f", 3, 260, 290, False)],
        f"file_path string, turn_key bigint, {SPAN}, in_agent boolean")
    compactions = spark.createDataFrame([("s", 30, 50), ("s", 45, 60), ("s", 90, 155), ("s", 155, 155), ("s", 190, 900)],
                                        f"session_id string, {SPAN}")
    assert rows(time_split(turns, tools, compactions)) == [
        ("s", 1, 100, 40, 30, 30, 30),      # tools 0-40, compactions 40-60 and 90-100
        ("s", 2, 100, 10, 0, 60, 30),       # tools 150-160, compactions 100-150 and 190-200
        ("s", 3, 0, 0, 0, 0, 0),            # ends before it begins
        ("s", 4, None, None, None, None, None),
        ("t", 1, 50, 0, 0, 0, 50)]


def test_nothing_runs_in_a_store_without_compactions(spark):
    turns = spark.createDataFrame([("s", "f", 1, 0, 10)], f"session_id string, file_path string, turn_key bigint, {SPAN}")
    tools = spark.createDataFrame([], f"file_path string, turn_key bigint, {SPAN}, in_agent boolean")
    assert rows(time_split(turns, tools, spark.createDataFrame([], f"session_id string, {SPAN}"))) == [("s", 1, 10, 0, 0, 0, 10)]
