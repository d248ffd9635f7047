"""Builders of small impression rows for unit tests (all values made up for the tests)."""

from feedrank.sources.tables import FEED_SHOWS, PHOTO_SHOWS

BASE = {"instanceId_userId": 1, "instanceId_objectId": 10, "metadata_ownerId": 100, "audit_clientType": "MOB",
        "audit_timestamp": 0, "metadata_createdAt": 0, "feedback": [], "split": "train"}


def feed(spark, rows, schema=FEED_SHOWS):
    names = [f.name for f in schema.fields]
    data = [tuple({**BASE, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def photo(spark, rows):
    return feed(spark, rows, PHOTO_SHOWS)
