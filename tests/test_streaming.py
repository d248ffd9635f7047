"""Streaming per-user counts: arrivals across restarts equal the batch counts, with no double counting."""

import datetime as dt

from feedrank.operators import stats
from feedrank.streaming.feedback_counts import read_counts, run_feedback_counts
from rows import feed


def _day_rows(spark, day, users, kinds):
    # Made-up impressions for the test: one row per (user, reaction list).
    return feed(spark, [{"instanceId_userId": u, "feedback": k, "day": day, "audit_timestamp": i}
                        for i, (u, k) in enumerate(zip(users, kinds))])


def test_stream_survives_restart_and_replay(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    d1, d2, d3 = dt.date(2018, 3, 1), dt.date(2018, 3, 2), dt.date(2018, 3, 3)
    first = _day_rows(spark, d1, [1, 1, 2], [["Liked"], ["Liked", "Liked"], None]).unionByName(
        _day_rows(spark, d2, [2, 3], [["Disliked", "Clicked"], []]))
    first.write.partitionBy("day").parquet(src)
    run_feedback_counts(spark, src, table, ckpt, max_files_per_trigger=1)
    # A late row of day 1 arrives in day 3's folder, along with a test row that must not count.
    late = _day_rows(spark, d3, [1, 3], [["Unliked"], ["ReShared"]]).unionByName(
        feed(spark, [{"instanceId_userId": 9, "feedback": None, "day": d3, "split": "test"}]))
    late.write.mode("append").partitionBy("day").parquet(src)
    run_feedback_counts(spark, src, table, ckpt)
    run_feedback_counts(spark, src, table, ckpt)
    got = sorted(tuple(r) for r in read_counts(spark, table).collect())
    everything = first.unionByName(late).where("split = 'train'")
    expected = sorted(tuple(r) for r in stats.user_feedback_counts(everything).collect())
    assert got == expected
    assert [r for r in got if r[0] == 1][0][1:] == (3, 2, 0, 0, 1, 0)
