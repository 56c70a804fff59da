"""From raw documents to packed training sequences, in five stages.

Each stage takes and returns documents; its result is stored before the next
one starts, so a failed run resumes from whole tables and no stage is planned
together with another. Further columns pass through all stages but the last
unchanged, whatever their names; without documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.jobs import GOOD_QUALITY, quality_model
from trisketch.llm.packing import pack_documents
from trisketch.llm.secret_scan import mask_secrets
from trisketch.llm.simhash import simhash_groups
from trisketch.llm.suffix_dedup import cut_repeats
from trisketch.sources.tables import load_table
from trisketch.sources.workspace import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return docs.where(quality_model(spark, docs, folder).score(F.col("text")) >= GOOD_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once.

    Ids may be missing or repeat, so rows are told apart by a key that is stored
    with them. A document without an id stays only if its whole group has none.
    """
    path = fresh_dir(spark, "keyed-documents")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    docs.select(F.monotonically_increasing_id().alias("key"), whole.alias("doc")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash_groups(rows.select("key", "doc.text"), "key", shingle=3, radius=2).select(F.col("id").alias("key"), "component")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = groups.join(rows.select("key", "doc.doc_id"), "key").groupBy("component").agg(F.min(place).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go.

    A character of several bytes that a cut would split goes as a whole.
    """
    out = cut_repeats(docs, rows_apart=True, whole_characters=True).where((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    text = F.col("kept").cast("string")
    return _with_size(out.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _with_size(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length, each from one document."""
    return pack_documents(docs)


def _with_size(docs: DataFrame) -> DataFrame:
    """``docs`` whose ``n_chars``, if they have that column, fits the text again."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored in the work folder and read again."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
