"""Final outcome of a request from made-up outcome reports."""

from datetime import datetime
from clickcast.plans.outcomes import merge_labeled_requests

T0, T1 = datetime(2026, 10, 31, 1), datetime(2026, 10, 31, 2)
REPORTS = [("a", 0, T0, "pixel"), ("a", 1, T1, "postback"),        # later correction
           ("b", 0, T1, "pixel"), ("b", 1, T1, "postback"),        # same-instant conflict: 1 wins
           ("c", 0, T0, "postback"), ("c", 0, T0, "pixel"),        # tie on feed: code-point order
           ("d", None, T1, "pixel"), ("d", 0, T0, "pixel")]        # null click is ignored
SCHEMA = "id string, click int, reported_at timestamp, feed string"


def test_a_stopped_merge_loses_and_repeats_nothing(spark, small_dir, tmp_path):
    table = str(tmp_path / "labeled")
    once = sorted(map(str, merge_labeled_requests(spark, small_dir, table).collect()))
    (tmp_path / "labeled" / "v=1").mkdir()  # a merge that was stopped
    assert sorted(map(str, merge_labeled_requests(spark, small_dir, table).collect())) == once
    assert len(once) == spark.read.parquet(f"{small_dir}/ad_requests.parquet").select("id").distinct().count()
