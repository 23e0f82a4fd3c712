"""Secret scans with a ledger of what has been scanned.

Texts are addressed by their SHA-256, so a text is scanned once however many
documents and versions hold it. A ledger folder on shared storage remembers
which blob was scanned with which version of the rules; later runs scan only
pairs that it lacks and join the stored findings to every document. All of it
is DataFrame code: patterns run in the JVM.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.jobs import run_dir
from hotgrid.llm.texts import free_name, read_documents
from hotgrid.sources.versioned import folder_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    ``hint`` is a cheaper pattern that every text with a match contains.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None


_GAP = r"""(?:[\s"',>#*|]|\\++[nrt]?+)++"""  # line breaks, also escaped ones, with quotes and marks of quoted or commented lines
_BASE64 = "[A-Za-z0-9+/=]"
# Everything up to the END line. Where that is missing: header fields, runs and whole lines of base64, and a short last run.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Za-z]++(?:-[A-Za-z]++)++:[ \t]*+[^\s\\]++(?:\R(?=\R))?+"
    rf"|{_GAP}{_BASE64}{{16,}}+|\R[ \t]*+{_BASE64}++(?=[ \t]*+(?:[\r\n]|\z)))*+"
    rf"(?:(?<={_BASE64}{{16}}){_GAP}(?=[A-Za-z]*+[0-9+/=]){_BASE64}++)?+)")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
         r"(?i)passw|secret|token|api_?key"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("key_block", _PRIVATE_KEY, 0, 1, r"PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

_LEDGER = "blob string, rules string, spans array<struct<start:int,rule:int,stop:int,kind:string>>"
_MASK = "[SECRET]"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for these rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob_id(text: str = "text") -> Column:
    """The address of a text: its SHA-256, a null text counting as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _matches(number: int, rule: Rule) -> Column:
    """For one rule: per match its length, the length of its value and of the text since the previous match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    valued = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    # Where a text is split, a match stood; so the lengths of the parts and of the matches give all places.
    parts = F.transform(F.split(text, rule.pattern, -1), F.length)
    each = F.transform(found, lambda match, i: F.struct(
        F.lit(number).alias("rule"), i.alias("nth"), F.get(parts, i).alias("since"), F.length(match).alias("length"),
        F.length(F.get(valued, i)).alias("valued")))
    return F.when(text.rlike(rule.hint or rule.pattern), each)


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, spans)`` for every text of ``blobs`` (``blob, text``) with a secret.

    Spans are sorted by start and rule; places count characters and the stop is
    exclusive. The matches of one rule never overlap. A blob may be given twice.
    """
    matches = F.flatten(F.array_compact(F.array(*[_matches(i, rule) for i, rule in enumerate(rules)])))
    rows = (blobs.select("blob", F.explode(matches).alias("m")).select("blob", "m.*")
            .dropDuplicates(["blob", "rule", "nth"]))
    so_far = Window.partitionBy("blob", "rule").orderBy("nth")
    stop = F.sum(F.col("since") + F.col("length")).over(so_far).cast("int")
    kinds, least = F.array(*[F.lit(r.kind) for r in rules]), F.array(*[F.lit(r.least) for r in rules])
    spans = rows.withColumn("stop", stop).where(F.col("valued") >= F.get(least, F.col("rule")))
    span = F.struct((F.col("stop") - F.col("length")).alias("start"), "rule", "stop", F.get(kinds, F.col("rule")).alias("kind"))
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def read_ledger(spark: SparkSession, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``(blob, spans)`` of all blobs that these rules have scanned; empty for a new ledger."""
    if not folder_exists(spark, ledger):
        return spark.createDataFrame([], _LEDGER).drop("rules")
    known = spark.read.schema(_LEDGER).parquet(ledger)
    return known.where(F.col("rules") == rules_version(rules)).drop("rules")


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """Scan what the ledger lacks and return ``(blob, spans)`` for every text that has secrets.

    ``versions`` has a ``text`` and a ``key`` for each version of each document.
    The folder ``ledger`` is created on first use. A row is added to it for
    every newly scanned blob, with or without secrets, in one commit: after a
    failed run the same blobs are scanned again. Null texts count as empty,
    repeated rows and null keys are allowed, and other columns are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(key).alias("holder"), F.coalesce("text", F.lit("")).alias("text"), blob_id().alias("blob"))
    unseen = (texts.groupBy("blob").agg(F.min("holder").alias("holder"))
              .join(read_ledger(spark, ledger, rules), "blob", "left_anti"))
    # One version of each unseen blob is read; its key and address together pick it out evenly.
    chosen = texts.alias("t").join(unseen.alias("u"), (F.col("t.blob") == F.col("u.blob"))
                                   & F.col("t.holder").eqNullSafe(F.col("u.holder"))).select("t.blob", "t.text")
    scanned = unseen.select("blob").join(find_spans(chosen, rules), "blob", "left")
    scanned.select("blob", F.lit(rules_version(rules)).alias("rules"), "spans").write.mode("append").parquet(ledger)
    # Scans at the same time can both have added a blob.
    return read_ledger(spark, ledger, rules).where(F.size("spans") > 0).dropDuplicates(["blob"])


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id") -> DataFrame:
    """``(key, blob, spans)`` for every row of ``docs``, with an empty array where there is no secret."""
    found = scan_versions(docs, ledger, rules, key)
    joined = docs.select(key, blob_id().alias("blob")).join(found, "blob", "left")
    return joined.select(key, "blob", F.coalesce("spans", F.expr("array()").cast(found.schema["spans"].dataType)).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                 mask: str = _MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns are kept.

    Overlapping secrets become one mask. Texts without secrets do not change.
    """
    blob, spans = free_name(docs, "blob"), free_name(docs, "spans")
    found = scan_versions(docs, ledger, rules, key).select(F.col("blob").alias(blob), F.col("spans").alias(spans))
    joined = docs.join(found, blob_id() == F.col(blob), "left")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(done: Column, span: Column) -> Column:
        clear = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        kept = F.when(span["start"] >= done["at"], F.concat(done["kept"], F.array(clear, F.lit(mask)))).otherwise(done["kept"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), kept.alias("kept"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["kept"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    masked = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.aggregate(spans, start, step, finish))
    return joined.withColumn("text", masked).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: their number by kind and their places."""
    found = find_secrets(read_documents(spark, tables_dir), run_dir(spark, "secret-ledger"))
    return found.select("doc_id", *[F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
