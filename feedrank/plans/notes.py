"""Note-track jobs over ``note_shows``, ``post_texts`` and ``post_topics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.scalars import text_flags as _text_flags
from feedrank.operators import categories, collapse, splits, text
from feedrank.plans.common import OBJECT, USER, table
from feedrank.session import cut, fresh_dir
from feedrank.sources import sinks


def _notes(spark, data_dir):
    return table(spark, data_dir, "note_shows")


def _texts(spark, data_dir):
    return table(spark, data_dir, "post_texts")


def collapse_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, post): like flag merged, other flags from the earliest showing."""
    return collapse.collapse_texts(_notes(spark, data_dir))


def _flag_sql(kind: str) -> str:
    return f"CAST(coalesce(list_contains(feedback, '{kind}'), false) AS INT)"


COLLAPSE_TEXTS_SQL = f"""
WITH m AS (SELECT instanceId_userId, instanceId_objectId, max({_flag_sql('Liked')}) AS isLiked,
             count(*) AS userObjectTimes, min(audit_timestamp) AS showAt FROM note_shows GROUP BY 1, 2),
f AS (SELECT n.instanceId_userId, n.instanceId_objectId, max({_flag_sql('Disliked')}) AS isDisLiked,
        max({_flag_sql('Clicked')}) AS isClicked, max({_flag_sql('ReShared')}) AS isReShared
      FROM note_shows n JOIN m ON n.instanceId_userId = m.instanceId_userId AND n.instanceId_objectId = m.instanceId_objectId
        AND n.audit_timestamp = m.showAt GROUP BY 1, 2)
SELECT instanceId_userId, instanceId_objectId, isLiked, isDisLiked, isClicked, isReShared, userObjectTimes, showAt
FROM m JOIN f USING (instanceId_userId, instanceId_objectId)
"""


def active_filter(log: DataFrame, recent_days: int = 14):
    """Rows of the test days or of training days before the last ``recent_days``."""
    days = splits.training_days(log)
    old = splits.range_filter(days, splits.Range(0, max(0, len(days) - recent_days)))
    return old | (F.col("split") == F.lit("test"))


def restrict_to_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of posts shown in the test days or in training days before the last two weeks."""
    notes = _notes(spark, data_dir)
    active = notes.where(active_filter(notes)).select(F.col(OBJECT).alias("objectId")).distinct()
    return _texts(spark, data_dir).join(active, "objectId", "left_semi")


_ACTIVE_SQL = """
d AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n
      FROM (SELECT DISTINCT day FROM note_shows WHERE split = 'train')),
act AS (SELECT ns.* FROM note_shows ns LEFT JOIN d USING (day)
        WHERE ns.split = 'test' OR (ns.split = 'train' AND d.i < d.n - 14))
"""

RESTRICT_TO_ACTIVE_SQL = f"""
WITH {_ACTIVE_SQL}
SELECT * FROM post_texts WHERE objectId IN (SELECT instanceId_objectId FROM act)
"""


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note showing paired with each text row of the post shown."""
    texts = _texts(spark, data_dir).select(F.col("objectId").alias(OBJECT), "preprocessed")
    return _notes(spark, data_dir).select(USER, OBJECT).join(texts, OBJECT).select(USER, OBJECT, "preprocessed")


USER_DOCUMENTS_SQL = """
SELECT n.instanceId_userId, n.instanceId_objectId, t.preprocessed
FROM note_shows n JOIN post_texts t ON n.instanceId_objectId = t.objectId
"""


def attach_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shown note post: its 70- and 120-named clusters and ``textCat``, -1 by default."""
    posts = _notes(spark, data_dir).select(OBJECT).distinct()
    return categories.post_topics(posts, table(spark, data_dir, "post_topics")).select(
        OBJECT, "cluster70", "cluster120", "textCat")


ATTACH_TOPICS_SQL = """
WITH p AS (SELECT DISTINCT instanceId_objectId FROM note_shows),
a AS (SELECT objectId, min(cluster) AS c FROM post_topics WHERE scheme = 'k70' GROUP BY 1),
b AS (SELECT objectId, min(cluster) AS c FROM post_topics WHERE scheme = 'k120' GROUP BY 1)
SELECT instanceId_objectId, CAST(coalesce(a.c, -1) AS INT) AS cluster70, CAST(coalesce(b.c, -1) AS INT) AS cluster120,
  CAST(coalesce(b.c, -1) AS INT) AS textCat
FROM p LEFT JOIN a ON a.objectId = p.instanceId_objectId LEFT JOIN b ON b.objectId = p.instanceId_objectId
"""


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text row: link-marker and site-marker flags."""
    return _text_flags(_texts(spark, data_dir)).select("objectId", "hasUrl", "hasOk")


TEXT_FLAGS_SQL = """
SELECT objectId, CAST(coalesce(contains(text, 'http'), false) AS INT) AS hasUrl,
  CAST(coalesce(contains(text, 'ok.ru'), false) AS INT) AS hasOk FROM post_texts
"""


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: number of text rows, and token count and link flags of one chosen row
    (smallest text, null texts last, then smallest token list)."""
    t = _texts(spark, data_dir)
    pick = F.min(F.struct(F.col("text").isNull().alias("_n"), F.col("text"), F.col("preprocessed"))).alias("_p")
    agg = t.groupBy("objectId").agg(F.count(F.lit(1)).alias("objectFixetTimes"), pick)
    flagged = _text_flags(agg.select("objectId", "objectFixetTimes", F.col("_p.text").alias("text"),
                                     F.col("_p.preprocessed").alias("preprocessed")))
    return flagged.select("objectId", "objectFixetTimes",
                          F.coalesce(F.size("preprocessed"), F.lit(0)).cast("int").alias("tokensN"), "hasUrl", "hasOk")


TEXT_STATS_SQL = """
WITH c AS (SELECT objectId, count(*) AS objectFixetTimes,
             arg_min(ROW(text, preprocessed), (text IS NULL, coalesce(text, ''), preprocessed)) AS r FROM post_texts GROUP BY 1)
SELECT objectId, objectFixetTimes, CAST(coalesce(len(r[2]), 0) AS INT) AS tokensN,
  CAST(coalesce(contains(r[1], 'http'), false) AS INT) AS hasUrl, CAST(coalesce(contains(r[1], 'ok.ru'), false) AS INT) AS hasOk
FROM c
"""


def filter_language(spark: SparkSession, data_dir: str, lang: str = "ru") -> DataFrame:
    """Post texts of one language (exact match), for embedding training."""
    return _texts(spark, data_dir).where(F.col("lang") == F.lit(lang))


FILTER_LANGUAGE_SQL = "SELECT * FROM post_texts WHERE lang = 'ru'"


def _corpus(spark, data_dir):
    return text.weighted_lists(_texts(spark, data_dir))


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens occur in each number of documents."""
    return text.frequency_spectrum(_corpus(spark, data_dir))


_DF_SQL = """
docs AS (SELECT row_number() OVER () AS rid, preprocessed FROM post_texts WHERE preprocessed IS NOT NULL),
tok AS (SELECT DISTINCT rid, unnest(preprocessed) AS token FROM docs),
df AS (SELECT token, count(*) AS df FROM tok GROUP BY 1)
"""

FREQUENCY_SPECTRUM_SQL = f"WITH {_DF_SQL} SELECT df, count(*) AS tokens FROM df GROUP BY 1"


def vocabulary(spark: SparkSession, data_dir: str, min_df: int = 16) -> DataFrame:
    """Tokens found in at least ``min_df`` documents, numbered densely in token order."""
    return text.vocabulary(_corpus(spark, data_dir), min_df)


VOCABULARY_SQL = f"""
WITH {_DF_SQL}
SELECT token, df, CAST(row_number() OVER (ORDER BY token) - 1 AS INT) AS token_index FROM df WHERE df >= 16
"""


def inverse_document_frequency(spark: SparkSession, data_dir: str, min_df: int = 16) -> DataFrame:
    """Unsmoothed IDF per vocabulary token, and one shared value (index -1) for rare tokens."""
    lists = _corpus(spark, data_dir)
    n_docs = _texts(spark, data_dir).where(F.col("preprocessed").isNotNull()).count()
    return text.idf_table(lists, text.vocabulary(lists, min_df), n_docs).select("token_index", "df", "idf")


INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_DF_SQL},
v AS (SELECT token, df, CAST(row_number() OVER (ORDER BY token) - 1 AS INT) AS token_index FROM df WHERE df >= 16),
n AS (SELECT count(*) AS n FROM docs),
o AS (SELECT count(DISTINCT rid) AS df FROM tok WHERE token NOT IN (SELECT token FROM v))
SELECT token_index, df, ln(n / df) AS idf FROM v, n
UNION ALL SELECT -1, df, ln(n / df) FROM o, n WHERE df > 0
"""


def _object_docs(spark, data_dir):
    notes = _notes(spark, data_dir)
    active = notes.where(active_filter(notes)).select(F.col(OBJECT).alias("objectId")).distinct()
    texts = _texts(spark, data_dir).where(F.col("preprocessed").isNotNull()).join(active, "objectId", "left_semi")
    return texts.groupBy("objectId").agg(F.min("preprocessed").alias("preprocessed"))


def object_text_tfidf(spark: SparkSession, data_dir: str, min_df: int = 16) -> DataFrame:
    """TF-IDF weights of each active note post's tokens (one text per post)."""
    docs = cut(_object_docs(spark, data_dir))
    lists = text.weighted_lists(docs)
    vocab = cut(text.vocabulary(lists, min_df))
    rare_df = text.rare_frequency(lists, vocab).first().df
    counts, lengths = text.token_counts(docs, "objectId")
    out = cut(text.tfidf(counts, lengths, vocab, rare_df, docs.count(), "objectId"))
    sinks.write_sparse_vectors(out, "objectId", "token_index", "weight", fresh_dir(spark, "object-tfidf"))
    return out


_TFIDF_SQL = """
df AS (SELECT token, sum(w) AS df FROM (SELECT DISTINCT rid, w, unnest(preprocessed) AS token FROM docs) GROUP BY 1),
v AS (SELECT token, df, row_number() OVER (ORDER BY token) - 1 AS token_index FROM df WHERE df >= 16),
n AS (SELECT sum(w) AS n FROM docs),
odf AS (SELECT sum(w) AS df FROM (SELECT DISTINCT rid, w FROM (SELECT rid, w, unnest(preprocessed) AS token FROM docs)
        WHERE token NOT IN (SELECT token FROM v))),
idf AS (SELECT token_index, ln(n / df) AS idf FROM v, n UNION ALL SELECT -1, ln(n / df) FROM odf, n WHERE df > 0)
"""

OBJECT_TEXT_TFIDF_SQL = f"""
WITH {_ACTIVE_SQL},
docs AS (SELECT objectId AS k, objectId AS rid, 1 AS w, min(preprocessed) AS preprocessed FROM post_texts
         WHERE preprocessed IS NOT NULL AND objectId IN (SELECT instanceId_objectId FROM act) GROUP BY 1),
{_TFIDF_SQL},
tc AS (SELECT k, token, count(*) AS c FROM (SELECT k, unnest(preprocessed) AS token FROM docs) GROUP BY 1, 2),
ln AS (SELECT k, len(preprocessed) AS l FROM docs),
ok AS (SELECT k FROM tc GROUP BY 1 HAVING count(*) >= 2)
SELECT tc.k AS objectId, tc.token, CAST(coalesce(v.token_index, -1) AS INT) AS token_index,
  tc.c / ln.l * coalesce(idf.idf, 0.0) AS weight
FROM tc JOIN ok USING (k) JOIN ln USING (k) LEFT JOIN v USING (token)
LEFT JOIN idf ON idf.token_index = coalesce(v.token_index, -1)
"""


def user_text_tfidf(spark: SparkSession, data_dir: str, min_df: int = 16) -> DataFrame:
    """TF-IDF weights of the tokens of all note texts shown to each active user.

    The corpus is one document per (showing, text row) pair, but it is never materialised:
    showings are counted per (user, post), text rows per post, and the pair counts multiply.
    """
    notes = _notes(spark, data_dir)
    active_users = notes.where(active_filter(notes)).select(USER).distinct()
    shows = cut(notes.join(active_users, USER, "left_semi")
                .groupBy(USER, F.col(OBJECT).alias("objectId")).agg(F.count(F.lit(1)).alias("m")))
    texts = _texts(spark, data_dir).where(F.col("preprocessed").isNotNull()).select("objectId", "preprocessed")
    per_post = shows.groupBy("objectId").agg(F.sum("m").alias("w"))
    lists = cut(text.weighted_lists(texts.join(per_post, "objectId"), "w"))
    n_docs = lists.agg(F.sum("w")).first()[0] or 0
    vocab = cut(text.vocabulary(lists, min_df))
    rare_df = text.rare_frequency(lists, vocab).first().df
    post_tokens = (texts.select("objectId", F.explode("preprocessed").alias("token"))
                   .groupBy("objectId", "token").agg(F.count(F.lit(1)).alias("c")))
    post_len = texts.groupBy("objectId").agg(F.sum(F.size("preprocessed")).alias("len"))
    counts = (shows.join(post_tokens, "objectId").groupBy(USER, "token")
              .agg(F.sum(F.col("m") * F.col("c")).alias("count")))
    lengths = shows.join(post_len, "objectId").groupBy(USER).agg(F.sum(F.col("m") * F.col("len")).alias("length"))
    out = cut(text.tfidf(counts, lengths, vocab, rare_df, n_docs, USER))
    sinks.write_sparse_vectors(out, USER, "token_index", "weight", fresh_dir(spark, "user-tfidf"))
    return out


USER_TFIDF_PAIRS_SQL = f"""
WITH {_ACTIVE_SQL},
au AS (SELECT DISTINCT instanceId_userId FROM act),
docs AS (SELECT n.instanceId_userId AS k, row_number() OVER () AS rid, 1 AS w, t.preprocessed
         FROM note_shows n JOIN post_texts t ON t.objectId = n.instanceId_objectId
         WHERE t.preprocessed IS NOT NULL AND n.instanceId_userId IN (SELECT instanceId_userId FROM au)),
{_TFIDF_SQL},
tc AS (SELECT k, token, count(*) AS c FROM (SELECT k, unnest(preprocessed) AS token FROM docs) GROUP BY 1, 2),
ln AS (SELECT k, sum(len(preprocessed)) AS l FROM docs GROUP BY 1),
ok AS (SELECT k FROM tc GROUP BY 1 HAVING count(*) >= 2)
SELECT tc.k AS instanceId_userId, tc.token, CAST(coalesce(v.token_index, -1) AS INT) AS token_index,
  tc.c / ln.l * coalesce(idf.idf, 0.0) AS weight
FROM tc JOIN ok USING (k) JOIN ln USING (k) LEFT JOIN v USING (token)
LEFT JOIN idf ON idf.token_index = coalesce(v.token_index, -1)
"""
USER_TEXT_TFIDF_SQL = USER_TFIDF_PAIRS_SQL
