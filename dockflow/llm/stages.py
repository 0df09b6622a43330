"""Stages of the corpus pipeline: functions of (spark, docs, root) that return what they keep.

``docs`` has the columns of the table ``documents``; further columns stay as they are.  Stages tell
rows apart by their place in the files that hold them, so repeated rows and null ids do no harm.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import exact_dedup, near_dedup, packing, quality_model, quality_rules
from dockflow.llm.queries import table, word_vocabulary
from dockflow.session import saved

LEAST_QUALITY = 0.7
CACHED_WORDS = 300_000  # Python workers keep what earlier stages left there


def send_few_texts(spark: SparkSession) -> None:
    """Let Spark send texts to Python in small batches, as long ones would fill the executors' memory.

    The setting stays in the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``_whole``, whatever its columns, with the file and place of each row in ``_row``.

    So rows can be told apart without a numbered copy of the whole texts.  Only documents that do
    not come from files are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = saved(docs, "documents")
        place = docs.metadataColumn("_metadata")
    # A hash of the path takes a tenth of its room; that any two of a million files share one has odds of 1 in 30 million.
    return docs.select(F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("index")).alias("_row"),
                       F.struct(*(docs[c] for c in docs.columns)).alias("_whole"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` (see ``placed``) whose place is not in ``dropped``.

    The places are saved first: Spark then knows their size when it plans the join, and moves the
    documents only if there are too many places to broadcast.
    """
    return rows.join(saved(dropped, "dropped"), "_row", "left_anti").select("_whole.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the adaptive quality rules reject."""
    rows = placed(docs)
    measured = quality_rules.measures(rows.select("_row", "_whole.lang", "_whole.source", "_whole.text")).drop("text")
    return without(rows, quality_rules.judge(saved(measured, "measured")).where("not kept").select("_row"))


def apply_quality_model(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier, fitted on all labelled documents, finds poor."""
    send_few_texts(spark)
    model = quality_model.fit(table(spark, root, "documents"), table(spark, root, "labels"))
    # Under numbered names, no column of the documents can clash with the score.
    names = ["text" if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)]
    scored = quality_model.score(docs.toDF(*names), model).where(F.col("score") >= LEAST_QUALITY)
    return scored.drop("score").toDF(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    send_few_texts(spark)
    rows = placed(docs)
    dropped = exact_dedup.exact_groups(rows.select("_whole.doc_id", "_row", "_whole.text")).where("not kept")
    return without(rows, dropped.select("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    send_few_texts(spark)
    rows = placed(docs)
    groups = near_dedup.near_groups(rows.select(F.struct("_whole.doc_id", "_row").alias("doc_id"), "_whole.text"))
    return without(rows, groups.where("not kept").select("doc_id._row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of the documents with its token ids and its place in a training sequence of 2048 tokens."""
    send_few_texts(spark)
    rows = placed(saved(packing.token_pieces(docs, word_vocabulary(), cached_words=CACHED_WORDS), "token-pieces"))
    places = saved(packing.pack(rows.select("_row", "_whole.length")).drop("length"), "places")  # the ids need not move
    return rows.join(places, "_row").select("_whole.*", "sequence_id", "offset")
