"""Find secrets in every version of every text, scanning each distinct text once per rule version."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import scratch_path, ship_package
from riverbed.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A text is searched only if its lower-case form holds one of ``hints``. Raise ``version`` when
    the rule changes: texts are then scanned again for this rule alone.
    """
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False
    hints: tuple[str, ...] = ("",)
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: From the first line of a key to its last, whatever stands between but another first line: header
#: lines, or line ends written as a backslash and a letter. Without a last line, the key's lines that follow.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s|\\+[nr])+(?:(?:Proc-Type|DEK-Info):[^\n\\]*|[A-Za-z0-9+/=]{20,}))*)")

#: Reports list kinds in this order where spans start together.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2,
         least=8, any_case=True, hints=("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", least=16, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", PRIVATE_KEY, hints=("-----begin",), version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hints=("eyj",)),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("gh",)),
)

BASE_KINDS = ("assign", "access", "hex")

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<kind: string, start: int, end: int>>"


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def find_spans(text: str, rules: list[Rule]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive; matches of one rule do not overlap."""
    lower = text.lower()
    found = []
    for rule in rules:
        if not any(hint in lower for hint in rule.hints):
            continue
        pattern = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
        found += [(rule.kind, m.start(), m.end()) for m in pattern.finditer(text)
                  if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return found


def update_ledger(spark: SparkSession, versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger has not seen of the ``text`` column, append it, and return the ledger.

    The ledger is a Parquet folder on a shared file system with a row per scanned text and run: its
    content address, the rule versions applied, and the spans found. Copies of a text, in one run or
    over time, are scanned once. An interrupted run leaves the ledger as it was.
    """
    ship_package(spark)
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
            .groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen")))
    by_name = {rule.name: rule for rule in rules}

    def scan(frames):
        for frame in frames:
            yield pd.DataFrame({
                "blob": frame["blob"], "rules": frame["rules"],
                "spans": [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text, [by_name[r] for r in names])]
                          for text, names in zip(frame["text"], frame["rules"])]})

    blobs = (versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    wanted = F.array(*map(F.lit, by_name))
    unseen = (blobs.join(seen, "blob", "left")
              .select("blob", "text", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
              .where(F.size("rules") > 0))
    unseen.mapInPandas(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def current_spans(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, spans`` of texts with findings, by the given rule versions, sorted by start and kind."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    names = F.array(*[F.lit(r.name) for r in rules])
    spans = (ledger.where(F.size("spans") > 0).select("blob", "rules", F.explode("spans").alias("span"))
             .withColumn("order", F.array_position(kinds, F.col("span.kind")))
             .where((F.col("order") > 0) & F.array_contains(F.col("rules"), F.get(names, (F.col("order") - 1).cast("int")))))
    item = F.struct(F.col("span.start"), "order", F.col("span.end"), F.col("span.kind"))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_set(item)).alias("spans"))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, ledger_path: str) -> DataFrame:
    """One row per document: counts by base kind, a digest of the base spans, and all spans as text."""
    ledger = update_ledger(documents.sparkSession, documents, ledger_path)
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (documents.select("doc_id", blob_id(F.col("text")).alias("blob")).join(current_spans(ledger), "blob", "left")
            .select("doc_id", *map(count, BASE_KINDS), F.sha2(_spelled(base), 256).alias("base_sha256"),
                    _spelled(spans).alias("spans")))


def without_secrets(documents: DataFrame, ledger_path: str, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret replaced by ``mark``; other texts and columns stay as they are.

    Spans that overlap are replaced together. ``n_chars``, where present, follows the new text.
    """
    ledger = update_ledger(documents.sparkSession, documents, ledger_path)
    # from left to right: text so far, and where the unread rest begins
    cut = F.aggregate(
        "spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(done["text"], F.substring("text", done["at"] + 1, s["start"] - done["at"]),
                                                      F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.char_length("text"))))
    # the columns travel as one, so that none clashes with those of the ledger
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    marked = (documents.select(whole, blob_id(F.col("text")).alias("blob")).join(current_spans(ledger), "blob", "left")
              .select("document", "spans", F.col("document.text").alias("text"))
              .withColumn("cut", F.when(F.col("spans").isNotNull(), cut)))
    changed = F.col("document").withField("text", F.col("cut"))
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.char_length("cut").cast(documents.schema["n_chars"].dataType))
    return marked.select(F.when(F.col("cut").isNull(), F.col("document")).otherwise(changed).alias("document")).select("document.*")


def document_secret_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``, through a ledger of this run."""
    return secret_report(read_table(spark, tables_dir, "documents"), scratch_path(spark, "secret-ledger"))
