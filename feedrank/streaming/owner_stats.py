"""Owner statistics kept up to date by merging one day of impressions at a time.

State, all under one folder:
- ``owners/v=N``: owner table after N merged days (rows, sum of ``ctr_high`` read null-as-0,
  distinct viewers);
- ``pairs/day=D``: (owner, user) pairs first seen on day D, for exact distinct counts;
- ``ledger/v=N``: the days merged so far, written last as the commit of step N.

Merging a day already in the ledger is a no-op, and a merge interrupted before its ledger
commit is redone from the previous version (its pair partition is recomputed against the
other days only), so re-running a day never changes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import zero_if_null
from feedrank.streaming import versioned

OWNER, USER = "metadata_ownerId", "instanceId_userId"
OWNER_SCHEMA = "metadata_ownerId bigint, ownerPopulation bigint, sumCtrHigh double, ownerUsersCount bigint"


def processed_days(spark: SparkSession, state_dir: str) -> tuple[int, list]:
    v = versioned.latest(spark, f"{state_dir}/ledger")
    if v is None:
        return 0, []
    days = versioned.read_version(spark, f"{state_dir}/ledger", v, "day date").collect()
    return v, sorted(r["day"] for r in days)


def merge_day(spark: SparkSession, log: DataFrame, day, state_dir: str,
              ledger: tuple[int, list] | None = None) -> bool:
    """Merge the rows of ``day`` into the owner table; False if the day was already merged.

    ``ledger`` is the (step, days) state when the caller already knows it (a loop over days);
    by default it is read from ``state_dir``.
    """
    step, days = ledger if ledger is not None else processed_days(spark, state_dir)
    if day in days:
        return False
    rows = log.where(F.col("day") == F.lit(day))
    pairs_root = f"{state_dir}/pairs"
    pairs = rows.select(OWNER, USER).distinct()
    if days:
        seen = spark.read.schema("metadata_ownerId bigint, instanceId_userId bigint, day date").parquet(pairs_root)
        pairs = pairs.join(seen.where(F.col("day").isin(days)).select(OWNER, USER), [OWNER, USER], "left_anti")
    pairs.write.mode("overwrite").parquet(f"{pairs_root}/day={day.isoformat()}")
    new_users = spark.read.parquet(f"{pairs_root}/day={day.isoformat()}").groupBy(OWNER).agg(
        F.count(F.lit(1)).alias("_u"))
    today = rows.groupBy(OWNER).agg(F.count(F.lit(1)).alias("_n"), F.sum(zero_if_null("auditweights_ctr_high")).alias("_s"))
    delta = today.join(new_users, OWNER, "full")
    if step:
        old = versioned.read_version(spark, f"{state_dir}/owners", step, OWNER_SCHEMA)
        merged = old.join(delta, OWNER, "full")
    else:
        merged = delta.withColumns({"ownerPopulation": F.lit(0).cast("long"), "sumCtrHigh": F.lit(0.0),
                                    "ownerUsersCount": F.lit(0).cast("long")})
    def z(c, t):
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    merged = merged.select(
        OWNER, (z("ownerPopulation", "long") + z("_n", "long")).alias("ownerPopulation"),
        (z("sumCtrHigh", "double") + z("_s", "double")).alias("sumCtrHigh"),
        (z("ownerUsersCount", "long") + z("_u", "long")).alias("ownerUsersCount"))
    versioned.write_version(merged, f"{state_dir}/owners", step + 1)
    ledger = spark.createDataFrame([(d,) for d in days + [day]], "day date")
    versioned.write_version(ledger, f"{state_dir}/ledger", step + 1)
    return True


def owner_table(spark: SparkSession, state_dir: str) -> DataFrame:
    step, _ = processed_days(spark, state_dir)
    if not step:
        return spark.createDataFrame([], "metadata_ownerId bigint, ownerPopulation bigint, ownerUsersCount bigint, "
                                         "ownerMean_auditweights_ctr_high double")
    t = versioned.read_version(spark, f"{state_dir}/owners", step, OWNER_SCHEMA)
    return t.select(OWNER, "ownerPopulation", "ownerUsersCount",
                    (F.col("sumCtrHigh") / F.col("ownerPopulation")).alias("ownerMean_auditweights_ctr_high"))


def incremental_owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every day of ``feed_shows`` (both splits) into a fresh owner table, one day per
    batch in day order, and return the table."""
    from feedrank.plans.common import table
    from feedrank.session import fresh_dir
    log = table(spark, data_dir, "feed_shows")
    state = fresh_dir(spark, "owner-stats")
    days = sorted(r["day"] for r in log.select("day").distinct().collect() if r["day"] is not None)
    ledger = processed_days(spark, state)
    for day in days:
        if merge_day(spark, log, day, state, ledger):
            ledger = (ledger[0] + 1, ledger[1] + [day])
    return owner_table(spark, state)
