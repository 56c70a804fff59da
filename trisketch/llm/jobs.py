"""Ready jobs ``(spark, folder) → DataFrame`` over the stored tables.

They return compact digests of what the operators produce, one row per input
row or piece, so that results of large runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.chat_examples import conversation_digests, prefix_examples
from trisketch.llm.fill_in_middle import fill_in_middle, restore_texts
from trisketch.llm.filter_audit import audit_orders, failing_unions, mark_copies, text_checks
from trisketch.llm.packing import pack_documents
from trisketch.llm.quality_rules import RuleEnsemble, fit_rules, labelled_sample
from trisketch.llm.secret_scan import find_secrets
from trisketch.llm.segmentation import decode_texts, segment_texts
from trisketch.llm.simhash import simhash_groups
from trisketch.llm.suffix_dedup import remove_repeats
from trisketch.llm.token_counts import longest_prefix, prefix_token_counts, token_total
from trisketch.llm.vector_links import vector_groups
from trisketch.llm.vector_search import nearest_vectors
from trisketch.sources.tables import load_table
from trisketch.sources.workspace import fresh_dir, materialize

GOOD_QUALITY = 0.3
HELD_OUT = 5


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts by kind and the spans ``kind:start:end`` with their digest."""
    found = find_secrets(load_table(spark, folder, "documents"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        F.col("id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text once 50-byte strings of earlier documents are cut out."""
    out = remove_repeats(load_table(spark, folder, "documents"))
    return out.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def is_held_out(doc_id: Column) -> Column:
    """Documents that never take part in learning: one in five, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> RuleEnsemble:
    """Rules learned from the labelled documents that are not held out."""
    labels = load_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_rules(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, 0 to 1, and whether it is good enough to keep."""
    docs = load_table(spark, folder, "documents")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_model(spark, docs, folder).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every text."""
    groups = simhash_groups(load_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenized document with its place and a checksum of its ids."""
    pieces = pack_documents(load_table(spark, folder, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("bigint").alias("offset"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector at a cosine of 0.95."""
    return vector_groups(load_table(spark, folder, "embeddings")).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                                                                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = load_table(spark, folder, "embeddings")
    found = nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every text: score, number of pieces, checksum of their ids and digest of the text they decode to."""
    found = segment_texts(load_table(spark, folder, "documents"), n=3)
    digests = found.select(F.col("id").alias("doc_id"), "rank", "score", (F.length("ids") / 4).cast("bigint").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "ids")
    return decode_texts(digests).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, store the examples, and report what the stored examples hold."""
    path = fresh_dir(turns.sparkSession, "chat-examples")
    prefix_examples(turns).write.option("compression", "zstd").parquet(path)
    return conversation_digests(turns.sparkSession.read.parquet(path)).withColumnRenamed("id", "conv_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per source in each of their 120 orders, and how much of it is good or toxic."""
    labels = load_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    checked = mark_copies(materialize(text_checks(load_table(spark, folder, "documents")))).join(labels, "id", "left")
    filters, marks = list("ABCDE"), ["good_lost", "toxic_lost"]
    report = audit_orders(failing_unions(checked, filters, marks, "part", "id"), filters, marks)
    return report.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley")


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every text was rearranged for filling in its middle, with digests of the output and of the text restored from it."""
    made = fill_in_middle(load_table(spark, folder, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return restore_texts(made).select(F.col("id").alias("doc_id"), F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                                      "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def token_counts(spark: SparkSession, folder: str, budget: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, whether it exceeds the budget, and how many of its characters fit."""
    docs = load_table(spark, folder, "documents")
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")).alias("doc"), "text")
    counted = prefix_token_counts(sized, id_col="doc")
    total = token_total(F.col("counts"))
    return counted.select("id.*", total.alias("n_tokens"), (total > budget).alias("over_limit"), longest_prefix(F.col("counts"), budget).alias("fitting_chars"))
