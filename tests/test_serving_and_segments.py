"""The serving table must not look ahead, and user segments must be k-means clusters of scaled vectors."""

import os

import numpy as np

from feedrank.operators.vectors import user_signal_vector
from feedrank.plans import collab, features


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_serving_table_has_no_columns_that_look_ahead(spark):
    columns = features.collab_lookahead_free_table(spark, _folder("sf0.001")).columns
    assert "userPopulation" in columns
    assert not [c for c in columns if c.endswith(("Next", "Max", "Min")) or c == "userObjectFeedSize"]


def test_users_are_nearest_to_their_own_segment(spark):
    path = _folder("sf0.01")
    found = {r[0]: r[1] for r in collab.user_clusters(spark, path, k=20, restarts=2).collect()}
    vectors = {r[0]: r[1] for r in user_signal_vector(spark.read.parquet(f"{path}/feed_shows.parquet")).collect()}
    assert found.keys() == vectors.keys()
    users = sorted(found)
    points, own = np.array([vectors[u] for u in users], float), np.array([found[u] for u in users])
    deviation = points.std(axis=0)
    points = (points - points.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    names = sorted(set(own))
    means = np.array([points[own == c].mean(axis=0) for c in names])
    distance = np.linalg.norm(points[:, None] - means[None], axis=2)
    mine = distance[np.arange(len(users)), np.searchsorted(names, own)]
    assert len(names) > 10
    assert (mine <= distance.min(axis=1) * (1 + 1e-6) + 1e-9).all()
