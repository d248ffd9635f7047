"""Projections and set helpers shared by the track pipelines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.columns import REACTIONS, reaction_flag

# Log column -> short name used by the feature tables of every track.
SHORT_NAMES = {
    "instanceId_userId": "userId",
    "instanceId_objectId": "objectId",
    "metadata_ownerId": "ownerId",
    "audit_clientType": "device",
    "metadata_createdAt": "createdAt",
    "audit_timestamp": "showAt",
    "ImageId": "images",
}
# Extra short names of the collab track.
COLLAB_SHORT_NAMES = {"instanceId_objectType": "objectType", "user_gender": "sex", "user_birth_date": "dob"}

# Reaction flags kept per track.
TRACK_FLAGS = {
    "collab": ["isLiked", "isDisLiked", "isUnLiked", "isReShared"],
    "photo": ["isLiked", "isDisLiked"],
    "note": ["isLiked", "isDisLiked", "isClicked", "isReShared"],
}


def project_impressions(log: DataFrame, track: str = "collab", submit: bool = False) -> DataFrame:
    """Short-named impression rows with the track's reaction flags (all 0 when ``submit``).

    Collab rows keep their raw signal columns; null numbers stay null here and are read as 0
    by the statistics that need it.
    """
    names = dict(SHORT_NAMES, **(COLLAB_SHORT_NAMES if track == "collab" else {}))
    renamed = log.withColumnsRenamed({k: v for k, v in names.items() if k in log.columns})
    flags = {f: (F.lit(0) if submit else reaction_flag(REACTIONS[f])) for f in TRACK_FLAGS[track]}
    return renamed.withColumns(flags)


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame read as null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).distinct()
