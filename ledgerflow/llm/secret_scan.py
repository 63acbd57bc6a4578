"""Find secrets in every version of every file, scanning each content once.

Most versions of a file, and many files, hold a text that was seen before. Texts are therefore addressed by
their SHA-256, and a ledger (a Parquet folder) remembers which rules have read which text and what they found.
A scan reads only texts with a rule that hasn't read them, and only by those rules, adds what it learned to the
ledger, and joins the findings of the ledger back to all paths. Raising a rule's version makes it read all
texts again; the others don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved
from ledgerflow.llm.textbytes import slices
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import has_files
from ledgerflow.sources.lake import table_scan

LEDGER = "blob string, rules array<string>, found array<struct<rule: string, start: long, stop: long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Rules in the order in which findings at one place are listed. The first three are general; the others know the
# published formats of private keys, tokens of code hosts and chat services, signed web tokens and URL logins.
RULES = (
    Rule("assign", ASSIGN, 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    # Runs of hex digits are never split, so asking for 24 at once finds the same as dropping shorter ones.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
BASE = ("assign", "access", "hex")


def find(text: str, rule: Rule, pattern: re.Pattern) -> list[dict]:
    """Places of ``rule`` in ``text``, leftmost first, without overlaps; in characters."""
    return [{"rule": rule.name, "start": m.start(), "stop": m.end()} for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What is known of each text; empty before the first scan."""
    if not has_files(spark, f"{ledger}/*.parquet"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_unseen(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Let each rule read each text (``blob``, ``text``) that it hasn't read, and note the findings in the ledger.

    Copies are merged before the shuffle, so a text that a third of all rows hold is sent once by each task.
    """
    spark = texts.sparkSession
    by_name = {rule.name: (rule, re.compile(rule.pattern, re.ASCII)) for rule in rules}
    done = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    missing = F.array_except(F.array(*map(F.lit, by_name)), F.coalesce("done", F.array().cast("array<string>")))
    unread = texts.groupBy("blob").agg(F.first("text").alias("text")).join(done, "blob", "left").select(
        "blob", "text", missing.alias("rules")).where(F.size("rules") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("blob", pa.string()), ("rules", pa.list_(pa.string())), ("found", pa.list_(pa.struct(
            [("rule", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))])
        for part in slices(batches, "text"):
            todo = part["rules"].to_pylist()
            found = [[x for name in names for x in find(text, *by_name[name])]
                     for text, names in zip(part["text"].to_pylist(), todo)]
            yield pa.RecordBatch.from_arrays([part["blob"], pa.array(todo, schema.field("rules").type),
                                              pa.array(found, schema.field("found").type)], schema=schema)

    unread.mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` (any columns that name a file and its version, and the text) with ``blob`` and ``secrets``.

    ``secrets`` lists start, place of its rule among ``rules``, kind and stop of each finding in order, in
    characters; it is empty where there are none. A null text is empty. Repeated rows stay. ``ledger`` is a
    folder that all executors share, kept from run to run; rerunning a scan, or one that was cut short, reads
    only what is still unread. Input columns named like a result are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = versions.withColumn("blob", F.sha2(text, 256))
    scan_unseen(addressed.select("blob", text.alias("text")), ledger, rules)

    names, kinds = (F.array(*[F.lit(getattr(rule, x)) for rule in rules]) for x in ("name", "kind"))

    def place(x: Column) -> Column:
        return F.array_position(names, x["rule"]).cast("int")

    current = F.transform(F.filter("found", lambda x: F.array_contains(names, x["rule"])), lambda x: F.struct(
        x["start"].alias("start"), place(x).alias("place"), F.element_at(kinds, place(x)).alias("kind"), x["stop"].alias("stop")))
    known = read_ledger(versions.sparkSession, ledger).where(F.size("found") > 0).select("blob", current.alias("found"))
    # Written first, so that the join below stands directly on both shuffles and a frequent text can be split.
    known = saved(known.groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("secrets")), "secrets")
    none = F.array().cast(known.schema["secrets"].dataType)
    return addressed.drop("secrets").join(known, "blob", "left").select(
        *[c for c in versions.columns if c not in ("blob", "secrets")], "blob", F.coalesce("secrets", none).alias("secrets"))


def as_text(secrets: Column) -> Column:
    """``kind:start:stop`` of each finding, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def secrets_table(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    docs = table_scan(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, scratch_path(spark, "secret-ledger"))
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(as_text(base), 256).alias("base_sha256"),
                        as_text(F.col("secrets")).alias("spans"))
