"""Model jobs on the collab log: like classifier, group ranker, scoring, importances,
categorical encoding and the ranked-list submission.

Inputs are the labelled rows' own columns plus out-of-fold target statistics of the
categorical columns. The prepared training matrix is written to the shared folder before
fitting, which cuts the lineage of its joins: an executor lost during the many passes of
boosting re-reads files instead of recomputing the joins.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.columns import has_reaction, is_train
from feedrank.functions.scalars import array_features
from feedrank.operators import boosting, categories, group_ranker, metrics, models, ranking, splits
from feedrank.operators.derived import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from feedrank.plans.common import DEVICE, OBJECT, OWNER, TS, USER, table
from feedrank.plans.features import model_matrix
from feedrank.session import cut, fresh_dir, stored
from feedrank.sources import sinks
from feedrank.sources.labels import image_classes_by_hash

log = logging.getLogger(__name__)

CUTOFF_MS = 1521500000000
ROWS_PER_FILE = 500_000


def _rows(spark, data_dir):
    return models.row_features(table(spark, data_dir, "feed_shows"))


ROW_ID = [USER, OBJECT, DEVICE, TS]


def prepare_inputs(fit: DataFrame, others: list[DataFrame], categoricals: list[str] | None = None,
             numeric: list[str] | None = None):
    """Encode ``categoricals`` (by default those a log row carries) and gather them with the ``numeric`` inputs
    (by default all numeric columns of the row) in ``features``; returns both parts and the names of the model's inputs."""
    categoricals = categoricals or models.ROW_CATEGORICALS
    if numeric is None:
        numeric = models.numeric_columns(fit, models.EXCLUDED_ROW_COLUMNS | set(categoricals) | {"label", "isUnLiked", "weight", "watch"})
    fit, others = models.target_encode(fit.drop(*models.LISTS), [o.drop(*models.LISTS) for o in others], categoricals, ROW_ID)
    features = numeric + [f"{c}_te" for c in categoricals]
    return models.feature_vector(fit, features), [models.feature_vector(o, features) for o in others], features


def _materialise(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared folder and read back, ``df`` being computed once. Model fitting makes many passes over this table
    with one task per file, so there is a file per core, and more once files would exceed ROWS_PER_FILE."""
    rows = stored(df, name)
    files, count = len(rows.inputFiles()), rows.count()
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, count // ROWS_PER_FILE)
    return rows if files >= wanted else stored(rows.repartition(wanted), name)


def _labelled(rows: DataFrame) -> DataFrame:
    """Training label: liked and not unliked before the cutoff, plainly liked after."""
    return splits.training_label(rows, CUTOFF_MS)


def _watch_from(rows: DataFrame, share: float = 0.15) -> int:
    """Show time from which on the latest rows, about ``share`` of all, lie."""
    return rows.select(F.percentile_approx(TS, 1 - share, 10_000)).first()[0] or 0


def fit_like_model(spark: SparkSession, fit: DataFrame, others: list[DataFrame], rounds: int | None = None,
                   categoricals: list[str] | None = None, numeric: list[str] | None = None):
    """Encode, store and fit; returns (model, features, fit rows, scored others).

    The latest fitting rows are only watched: boosting goes on as long as their loss falls. A known number of ``rounds``
    is fitted on all rows instead.
    """
    fit, others, features = prepare_inputs(models.positive_weight(fit), others, categoricals, numeric)
    fit = _materialise(fit.select(*ROW_ID, "label", "weight", "features"), "like-train")
    if rounds:
        model = models.fit_rounds(fit, rounds)
    else:
        start = _watch_from(fit)
        model, losses = models.fit_watching(fit.where(F.col(TS) <= start), fit.where(F.col(TS) > start))
        log.info("like model: %d rounds, watched loss by round %s", model.getNumTrees, losses)
    return model, features, fit, [models.with_scores(model, o) for o in others]


def _report(spark: SparkSession, model, scored: dict[str, DataFrame]) -> str:
    """Save the model and a table of log loss per part, with the number of rounds; returns the folder."""
    base = fresh_dir(spark, "like-model")
    model.save(spark, f"{base}/model")
    parts = [df.select(F.lit(part).alias("part"), "probability_1", "label") for part, df in scored.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    p = F.least(F.greatest(F.col("probability_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    report = rows.groupBy("part").agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(metrics.log_loss(p, F.col("label"))).alias("logloss"),
                                      F.lit(model.getNumTrees).alias("rounds"))
    sinks.write_table(report, f"{base}/report")
    log.info("like model log loss: %s", json.dumps({r["part"]: r["logloss"] for r in report.collect()}))
    return base


def train_like_model(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Boosted-tree like classifier fitted before the cutoff; probabilities for later rows.

    The fitted model and the training and validation log loss are saved in the shared folder.
    """
    rows = _labelled(_rows(spark, data_dir))
    fit = rows.where(F.col(TS) < CUTOFF_MS)
    valid = rows.where(F.col(TS) >= CUTOFF_MS)
    model, _, fit_m, (valid_s,) = fit_like_model(spark, fit, [valid], rounds)
    valid_s = stored(valid_s.select(USER, OBJECT, TS, "probability_1", "label"), "validation-scores")
    _report(spark, model, {"train": models.with_scores(model, fit_m), "valid": valid_s})
    return valid_s.select(USER, OBJECT, TS, F.col("probability_1").alias("probability"))


def feature_importance(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Importance of each input feature of the like model fitted before the cutoff."""
    rows = _labelled(_rows(spark, data_dir))
    model, features, _, _ = fit_like_model(spark, rows.where(F.col(TS) < CUTOFF_MS), [], rounds)
    pairs = [(name.removesuffix("_te"), value) for name, value in models.feature_importances(model, features)]
    return spark.createDataFrame(pairs, "feature string, importance double")


def score_impressions(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Refit the like model on all labelled rows and score every test row (raw margin and class).

    Predictions are stored as a table in the shared folder.
    """
    log_rows = _rows(spark, data_dir)
    fit = _labelled(log_rows)
    test = log_rows.where(F.col("split") == "test").withColumn("label", F.lit(0))
    model, _, _, (scored,) = fit_like_model(spark, fit, [test], rounds)
    out = scored.select(USER, OBJECT, TS, F.col("margin").alias("prediction"), "predicted_class")
    return stored(out, "test-predictions")


def _ranker_parts(spark: SparkSession, early: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (user, post) of the early part, and all encoded rows of the late one."""
    early, (late,), _ = prepare_inputs(early, [late])
    return _latest_showings(early), late


def _latest_showings(rows: DataFrame) -> DataFrame:
    """Per (user, post): its latest row's inputs, as rankers read them, and whether any of its rows was liked."""
    inputs = rows.select(USER, OBJECT, "label", F.struct(TS, F.xxhash64("features")).alias("_at"), group_ranker.single_floats(rows).alias("features"))
    return inputs.groupBy(USER, OBJECT).agg(F.max_by("features", "_at").alias("features"), F.max("label").alias("label"))


def train_group_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranker with users as query groups, fitted before the cutoff; scores later rows.

    Its loss is the cross-entropy of likes, in part after the shift that suits each user best.
    """
    rows = _labelled(_rows(spark, data_dir))
    fit, valid = _ranker_parts(spark, rows.where(F.col(TS) < CUTOFF_MS), rows.where(F.col(TS) >= CUTOFF_MS))
    rankers, losses = group_ranker.fit_group_rankers(fit, USER, losses=("cross_entropy",))
    log.info("group ranker loss, before and after: %s", losses)
    return valid.select(USER, OBJECT, TS, rankers["cross_entropy"].score().alias("score"))


def group_loss_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every later (user, post) by three rankers, each fitted with its own loss over a user's posts.

    Which loss orders likes best is written to the shared folder: the mean per-user ROC AUC of each.
    """
    rows = _rows(spark, data_dir).where(is_train()).withColumn("label", has_reaction("Liked").cast("int"))
    fit, valid = _ranker_parts(spark, rows.where(F.col(TS) < CUTOFF_MS), rows.where(F.col(TS) >= CUTOFF_MS))
    rankers, _ = group_ranker.fit_group_rankers(fit, USER)
    latest = _latest_showings(valid)
    scores = F.array(*[F.struct(F.lit(loss).alias("loss"), ranker.score(F.col("features")).alias("score")) for loss, ranker in rankers.items()])
    scored = stored(latest.select(USER, OBJECT, "label", F.inline(scores)), "group-loss-scores")
    report = metrics.auc_by_group(scored, ["loss", USER], "score", "label").groupBy("loss").agg(F.avg("auc").alias("mean_user_auc"), F.count("auc").alias("users"))
    sinks.write_table(report, fresh_dir(spark, "group-loss-report"))
    return scored.select("loss", USER, OBJECT, "score")


# The eighteen categorical columns by their log names, in output order.
ENCODED = [USER, OWNER, DEVICE, "instanceId_objectType", "audit_resourceType", "metadata_authorId", "user_gender",
           "membership_status", "myCat", "ownerCat2", "userCat2", "userLikedCat2", "textCat", "user_region",
           "user_ID_country", "user_ID_Location", "IS_EXTERNAL_SHARE", "metadata_platform"]


def encode_categoricals(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Like rates of each row's eighteen categories: out of fold on labelled rows, over all labelled
    rows on test rows.

    A user's likes decide ``userLikedCat2`` of that user's later rows, so this category's folds hold
    whole users; no row's rate then depends on its own reaction.
    """
    rows = categories.row_categories(table(spark, data_dir, "feed_shows"), table(spark, data_dir, "post_topics"),
                                     image_classes_by_hash(table(spark, data_dir, "image_classes")))
    rows = array_features(rows).select(*dict.fromkeys(ROW_ID + ENCODED), "split",
                                       (has_reaction("Liked") & ~has_reaction("Unliked")).cast("int").alias("label"))
    rows = cut(rows)
    fit, (test,) = models.target_encode(rows.where(is_train()), [rows.where(~is_train())], ENCODED, ROW_ID, folds=folds,
                                        grouped={"userLikedCat2": [USER]})
    names = ROW_ID + [f"{c}_te" for c in ENCODED]
    return fit.select(*names).unionByName(test.select(*names))


def _submission_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", (has_reaction("Liked") & ~has_reaction("Unliked")).cast("int"))


def _holdout_scores(spark: SparkSession, rows: DataFrame, rounds: int | None, holdout_days: int) -> tuple[DataFrame, int]:
    """Fit on all but the last ``holdout_days`` training days and score those days; also returns the number of rounds."""
    train = _submission_label(rows.where(is_train()))
    days = splits.training_days(train)
    ranges = splits.mode_ranges("ForTest", len(days), test_days=holdout_days)
    early = train.where(splits.range_filter(days, ranges["history"]))
    late = train.where(splits.range_filter(days, ranges["current"]))
    model, _, _, (late_s,) = fit_like_model(spark, early, [late], rounds)
    return late_s.withColumn("y", has_reaction("Liked").cast("int")), model.getNumTrees


def like_model_holdout_auc(spark: SparkSession, data_dir: str, rounds: int | None = None,
                           holdout_days: int = 7) -> DataFrame:
    """Per-user ROC AUC of the like model on the last ``holdout_days`` training days, fitted on
    the earlier days, for users with liked and unliked rows there."""
    scored, _ = _holdout_scores(spark, _rows(spark, data_dir), rounds, holdout_days)
    out = metrics.auc_by_group(scored, [USER], "margin", "y")
    return out.where(F.col("auc").isNotNull()).select(USER, "positives", "negatives", "auc")


def feed_ranking_submission(spark: SparkSession, data_dir: str, rounds: int | None = None,
                            holdout_days: int = 7) -> DataFrame:
    """Train on labelled rows, score every test row and rank each test user's posts.

    First a holdout check: fit on all but the last ``holdout_days`` training days and log the
    mean per-user AUC on those days. Then refit on every labelled row with as many rounds, score the test rows,
    take each (user, post)'s best score and write gzip CSV lines ``user,"[o1, o2]"``.
    """
    rows = _rows(spark, data_dir)
    train = _submission_label(rows.where(is_train()))
    late, rounds = _holdout_scores(spark, rows, rounds, holdout_days)
    per_user = metrics.auc_by_group(late, [USER], "margin", "y")
    holdout = per_user.where(F.col("auc").isNotNull()).agg(F.avg("auc")).first()[0]
    log.info("holdout mean per-user AUC: %s", holdout)
    sinks.write_table(spark.createDataFrame([(holdout,)], "mean_user_auc double"), fresh_dir(spark, "holdout-auc"))

    test = rows.where(F.col("split") == "test").withColumn("label", F.lit(0))
    _, _, _, (scored,) = fit_like_model(spark, train, [test], rounds=rounds)
    lists = ranking.ranked_lists(ranking.pair_scores(scored, "margin"))
    path = fresh_dir(spark, "submission")
    sinks.write_ranked_lists(lists, USER, "objects", path)
    return sinks.read_ranked_lists(spark, path)


def _wide_rows(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """The model matrix of one slice with row ids and label, written once for all later passes."""
    matrix = model_matrix(spark, data_dir, mode, keep=ROW_ID)
    label = ((F.col("isLiked") == 1) & (F.col("isUnLiked") == 0)).cast("int")
    return _materialise(matrix.withColumn("label", label), f"matrix-{mode}")


def _fit_wide(spark: SparkSession, fit: DataFrame, other: DataFrame, rounds: int | None) -> DataFrame:
    scored = fit_like_model(spark, fit, [other], rounds, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)[3][0]
    return stored(scored.select(USER, OBJECT, F.col("margin").alias("score"), "label"), "wide-model-scores")


def wide_model_validation(spark: SparkSession, train: DataFrame, rounds: int | None = None) -> DataFrame:
    """Per-user ROC AUC on rows shown from the cutoff on, of the model fitted on the earlier ones."""
    scored = _fit_wide(spark, train.where(F.col(TS) < CUTOFF_MS), train.where(F.col(TS) >= CUTOFF_MS), rounds)
    return metrics.auc_by_group(scored, [USER], "score", "label").where(F.col("auc").isNotNull())


def feature_table_ranking(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Rank each test user's posts by a like model on the 169 columns of the collab feature table.

    The model is first validated on the later training rows (mean AUC written to the shared folder),
    then fitted on all of them. Scores are stored as a table, lists as gzip CSV lines ``user,"[o1, o2]"``.
    """
    train, test = _wide_rows(spark, data_dir, "ForTrainForSubmit2"), _wide_rows(spark, data_dir, "ForSubmit")
    report = wide_model_validation(spark, train, rounds).agg(F.count(F.lit(1)).alias("users"), F.avg("auc").alias("mean_user_auc"))
    sinks.write_table(report, fresh_dir(spark, "wide-model-validation"))
    scores = ranking.pair_scores(_fit_wide(spark, train, test, rounds), "score")
    sinks.write_ranked_lists(ranking.ranked_lists(scores), USER, "objects", fresh_dir(spark, "wide-model-lists"))
    return ranking.ranked_positions(scores).select(USER, OBJECT, "score", "rank")


def ensemble_holdout_report(spark: SparkSession, data_dir: str, holdout_days: int = 7) -> DataFrame:
    """How well three like models and the sum of their scores order each user's posts on the last training days.

    ``a`` are boosted trees, ``b`` is a ranker with users as groups, ``c`` is a forest of independent trees. All are fitted on the
    earlier days. The first and last give log-odds, so the scores have like scales. Each model's scores by user and post are
    written to the shared folder.
    """
    train = _submission_label(_rows(spark, data_dir).where(is_train()))
    days = splits.training_days(train)
    ranges = splits.mode_ranges("ForTest", len(days), test_days=holdout_days)
    early, late = (train.where(splits.range_filter(days, ranges[part])) for part in ("history", "current"))
    early, (late,), _ = prepare_inputs(models.positive_weight(early), [late.withColumn("liked", has_reaction("Liked").cast("int"))])
    early = _materialise(early.select(*ROW_ID, "label", "weight", "features"), "ensemble-train")
    late = stored(late.select(USER, OBJECT, "liked", "features"), "ensemble-holdout")
    start = _watch_from(early)
    boosted, _ = models.fit_watching(early.where(F.col(TS) <= start), early.where(F.col(TS) > start))
    rankers, _ = group_ranker.fit_group_rankers(early, USER, losses=("softmax",))
    forest = models.like_forest().fit(early)
    odds = F.least(F.greatest(F.col("probability_1"), F.lit(1e-6)), F.lit(1 - 1e-6))
    by_model = {"a": late.transform(lambda d: models.with_scores(boosted, d)).withColumn("row_score", F.col("margin") * 2),
                "b": late.withColumn("row_score", rankers["softmax"].score()),
                "c": late.transform(lambda d: models.with_scores(forest, d)).withColumn("row_score", F.ln(odds / (1 - odds)))}
    scores = {name: stored(ranking.pair_scores(rows, "row_score"), f"holdout-scores-{name}") for name, rows in by_model.items()}
    scores["blend"] = ranking.blend_scores(list(scores.values()))
    liked = late.groupBy(USER, OBJECT).agg(F.max("liked").alias("liked"))
    rows = reduce(DataFrame.unionByName, [s.select(F.lit(name).alias("model"), USER, OBJECT, "score") for name, s in scores.items()])
    aucs = metrics.auc_by_group(rows.join(liked, [USER, OBJECT]), ["model", USER], "score", "liked")
    names = spark.createDataFrame([(name,) for name in scores], "model string")
    return names.join(aucs.groupBy("model").agg(F.count("auc").alias("users"), F.avg("auc").alias("auc")), "model", "left").select(
        "model", F.coalesce("users", F.lit(0).cast("long")).alias("users"), "auc")


def like_model_tuning(spark: SparkSession, data_dir: str, rates: tuple[float, ...] = (0.21, 0.3, 0.35, 0.45), patience: int = 20) -> DataFrame:
    """Log loss of the boosted like model by learning rate and round, on fitting and on later rows.

    Each rate stops ``patience`` rounds after its lowest later loss. ``chosen`` marks the lowest of all; that model, cut to that
    round, is saved in the shared folder.
    """
    rows = _labelled(_rows(spark, data_dir))
    early, late = rows.where(F.col(TS) < CUTOFF_MS), rows.where(F.col(TS) >= CUTOFF_MS)
    share = models.label_rate(early)
    early, (late,), _ = prepare_inputs(models.positive_weight(early, rate=share), [models.positive_weight(late, rate=share)])
    early, late = (_materialise(part.select("label", "weight", "features"), "tuning") for part in (early, late))
    packed, found, best = boosting.pack(early, late), [], None
    for rate in rates:
        model, watched = models.fit_packed(packed, patience=patience, step=rate, whole=True)
        found += [(rate, i + 1, model.fit_losses[i], loss) for i, loss in enumerate(watched)]
        if watched and (best is None or min(watched) < best[0]):
            best = min(watched), rate, watched.index(min(watched)) + 1, model
    if best:
        best[3].first_rounds(best[2]).save(spark, f"{fresh_dir(spark, 'tuned-like-model')}/model")
    table = [(*row, best is not None and row[:2] == best[1:3]) for row in found]
    return spark.createDataFrame(table, "learning_rate double, round int, fit_loss double, valid_loss double, chosen boolean")
