"""Hand-worked per-user vectors (all rows made up for the tests)."""

from feedrank.operators import vectors
from rows import photo


def _classes(**counts):
    return [float(counts.get(f"c{k}", 0)) for k in range(22)]


def test_activity_vector_of_three_rows(spark):
    rows = spark.createDataFrame([(1, "MOB", 1, 1, 0, 3, 10, 100), (1, "MOB", 2, 0, 1, None, 20, 200), (1, "WEB", 3, 0, 0, 21, 60, 600)],
                                 "instanceId_userId long, audit_clientType string, imagesN int, isLiked int, isDisLiked int, myCat int, "
                                 "objectDayPopulation long, showDelay long")
    assert vectors.user_activity_vector(rows).first().vector == [
        2.0, 0.0, 1.0, 2.0, 1.0, 1 / 3, 1.0, 1 / 3, *_classes(c0=1, c3=1, c21=1), 30.0, 30.0, 300.0]


def test_feedback_vector_of_two_rows(spark):
    log = photo(spark, [{"feedback": ["Liked"], "ImageId": ["a", "b"]}, {"audit_clientType": "API", "feedback": ["Disliked"], "ImageId": None},
                        {"instanceId_userId": 2}])
    classes = spark.createDataFrame([("a", 5, 0.9), ("b", 6, 0.9)], "hash string, clazz int, score double")
    found = {r.instanceId_userId: r.vector for r in vectors.user_feedback_vector(log, classes).collect()}
    assert found == {1: [1.0, 1.0, 0.0, 1.0, 1.0, 0.5, 1.0, 0.5, *_classes(c5=1), 1.0, 0.0, 0.0, 1.0, *_classes(c5=1), 2.0, 1.0]}
