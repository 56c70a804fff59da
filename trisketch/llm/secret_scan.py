"""Incremental search for secrets in every version of every text.

Texts are addressed by their SHA-256 digest, so a version that occurs under many
paths, or again in a later run, is one blob. A ledger remembers which rule
versions each blob has been scanned with and what they found. A run scans only
the (blob, rule version) pairs that the ledger lacks and then joins the findings
back to all paths.

The ledger folder holds two tables, ``findings(blob, rule, spans)`` and
``scanned(blob, rules)``. ``scanned`` is written last: a run that is interrupted
before it scans the same pairs again, and repeated findings count once.

Everything is built from column functions. Positions come from the lengths of
the matches and of the text between them, in characters (code points).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.sources.tables import stored_table
from trisketch.sources.workspace import fresh_dir, materialize

MASK = "[secret]"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, left to right without overlap, whose ``group`` has ``min_length`` characters.

    Matches that are too short are dropped after matching; they still use up
    their characters. Raise ``version`` whenever anything else changes.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


# Words before a value, access key prefixes and long hexadecimal runs.
RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: SecretRule) -> Column:
    """For each match: rule, place, characters since the match before, its own, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    found = F.transform(F.filter(lengths, lambda x: x["size"].isNotNull()), lambda x, i: F.struct(
        F.lit(rule.key).alias("rule"), i.alias("place"), x["gap"].alias("gap"), x["size"].alias("size"),
        (x["value"] >= rule.min_length).alias("long_enough")))
    return F.when(text.rlike(rule.pattern), found)


def scan_new_blobs(docs: DataFrame, id_col: str, text_col: str, ledger: str, rules=RULES) -> DataFrame:
    """Scan what the ledger lacks and add it; returns ``(id, blob)`` for every row of ``docs``.

    One row per new blob brings its text to the scan, so copies are not scanned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    addressed = materialize(texts.select("id", _blob(F.col("text")).alias("blob")))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    owners = addressed.groupBy("blob").agg(F.min("id").alias("owner"))
    known = stored_table(spark, os.path.join(ledger, "scanned"), "blob binary, rules array<string>")
    if known is None:
        owners = owners.withColumn("rules", wanted)
    else:
        seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        owners = owners.join(seen, "blob", "left").select(
            "blob", "owner", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")
        ).where(F.size("rules") > 0)
    texts = texts.withColumn("address", _blob(F.col("text")))
    owned = texts.join(owners.hint("shuffle_hash"), (F.col("address") == F.col("blob")) & F.col("id").eqNullSafe(F.col("owner")))
    none = F.array().cast("array<struct<rule:string,place:int,gap:int,size:int,long_enough:boolean>>")
    found = [F.coalesce(F.when(F.array_contains("rules", r.key), _matches(F.col("text"), r)), none) for r in rules]
    scanned = materialize(owned.select("blob", "rules", F.concat(*found).alias("found"))).dropDuplicates(["blob"])

    so_far = Window.partitionBy("blob", "rule").orderBy("place")
    spans = (
        scanned.select("blob", F.inline("found"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where("long_enough")
        .groupBy("blob", "rule")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "end"))).alias("spans"))
    )
    spans.write.mode("append").parquet(os.path.join(ledger, "findings"))
    scanned.select("blob", "rules").write.mode("append").parquet(os.path.join(ledger, "scanned"))
    return addressed


def ledger_findings(spark, ledger: str, rules=RULES) -> DataFrame:
    """``(blob, secrets)`` for every blob in which the given rule versions found something.

    ``secrets`` is an array of (start, place of the rule in ``rules``, kind, end)
    in that order; ends are exclusive.
    """
    stored = spark.read.schema("blob binary, rule string, spans array<struct<start:bigint,end:bigint>>").parquet(os.path.join(ledger, "findings"))
    names = spark.createDataFrame([(r.key, i, r.kind) for i, r in enumerate(rules)], "rule string, nth int, kind string")
    return (
        stored.dropDuplicates(["blob", "rule"]).join(F.broadcast(names), "rule")
        .select("blob", "nth", "kind", F.inline("spans"))
        .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "nth", "kind", "end"))).alias("secrets"))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None, rules=RULES) -> DataFrame:
    """``(id, secrets)`` for every row of ``docs``; ``secrets`` is empty where nothing was found.

    Pass the same ``ledger`` folder each time to scan only new texts and new
    rule versions; without one the run starts a ledger in the work folder. A null
    text counts as empty, repeated rows come back as often as they occur.
    """
    ledger = ledger or fresh_dir(docs.sparkSession, "secret-ledger")
    addressed = scan_new_blobs(docs, id_col, text_col, ledger, rules)
    found = ledger_findings(docs.sparkSession, ledger, rules)
    none = F.array().cast("array<struct<start:bigint,nth:int,kind:string,end:bigint>>")
    return addressed.join(found, "blob", "left").select("id", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None, rules=RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; overlapping secrets become one."""
    ledger = ledger or fresh_dir(docs.sparkSession, "secret-ledger")
    scan_new_blobs(docs, id_col, text_col, ledger, rules)
    found = ledger_findings(docs.sparkSession, ledger, rules)
    text = F.col("text")

    def step(state: Column, secret: Column) -> Column:
        clean = F.substring(text, state["at"] + 1, secret["start"].cast("int") - state["at"])
        out = F.when(secret["start"] >= state["at"], F.concat(state["out"], clean, F.lit(mask))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], secret["end"].cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate("secrets", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    others = F.struct(*[F.lit(None).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
    given = F.col(f"`{text_col}`")
    joined = docs.select(others.alias("others"), given.alias("text"), _blob(given).alias("blob")).join(found, "blob", "left")
    result = F.when(F.col("secrets").isNull(), text).otherwise(masked)
    return joined.select(*[result.alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in docs.columns])
