"""Physical plan checks: no pair-producing joins, no row-at-a-time Python, pushdown reaches the scan."""

import pytest

import oracle
from feedrank.plans import collab, evaluation, features, notes, photo, sequences

JOBS = [
    collab.owner_affinity_ranking, collab.object_stats, collab.owner_stats, collab.mean_deviations,
    collab.topic_counts, collab.attach_history_stats, sequences.next_counters, sequences.value_successor,
    sequences.next_distinct_value, photo.feed_sessions, photo.known_like, photo.user_image_class_profile,
    notes.user_text_tfidf, notes.object_text_tfidf, evaluation.per_user_auc, features.collab_feature_table,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_joins_or_python_rows(spark, job):
    plan = _plan(job(spark, oracle.sf_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_slice_filters_and_columns_reach_the_scan(spark):
    plan = _plan(collab.attach_history_stats(spark, oracle.sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(split), IsNotNull(day), EqualTo(split,train), GreaterThanOrEqual(day," in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("auditweights" not in line for line in scans)
