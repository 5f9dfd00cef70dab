"""Incremental secret scanning across all file versions, with a ledger to avoid rescanning.

Content is identified by its SHA-256, and a rule by a digest of its definition. The ledger records
which (blob, rule) pairs were scanned and the match offsets; it never stores the secrets themselves.
All scanning uses built-in Spark SQL functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from regiometer.functions.columns import named
from regiometer.llm.frames import materialize
from regiometer.operators.joins import lookup
from regiometer.storage.locations import Location, Path


@dataclass(frozen=True)
class Rule:
    """A Java regex `pattern` that is reported when `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes with the rule definition, forcing a rescan of every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules, plus credentials with a recognisable published format.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule(
        "service_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{20,}"
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

_LEDGER_ENTRY_SCHEMA = (
    "blob binary, scanned array<string>, "
    "findings array<struct<start: long, rule: string, end: long>>"
)


class Ledger:
    """Scan history, stored as one table per scan of `blob`, `scanned` rules and `findings`."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = Location(spark, folder)

    def read(self) -> DataFrame:
        """Read the entries of completed scans. Interrupted scans are skipped, so they are rerun."""
        scan_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("scan-")
        ]
        completed_paths = [
            str(path) for path in scan_dirs if (path / "_finished.json").exists()
        ]
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*completed_paths)

    def append(self, entries: DataFrame) -> None:
        with self.folder.attempt("scan") as scan_dir:
            entries.write.parquet(str(scan_dir))
            (scan_dir / "_finished.json").write_json({})


def scan_versions(
    versions: DataFrame,
    ledger: Ledger,
    keys: Sequence[str] = ("path", "version"),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's `keys`, content hash (`blob`) and the `findings` in its `text`.

    Only (blob, rule) pairs missing from `ledger` are scanned, using one copy of each blob, and the
    results are appended to the ledger. A finding has a `kind` and `start` and `end` offsets in code
    points. Findings are sorted by start, then by rule order.

    Null text is treated as empty. Duplicate rows and rows with null keys each get a result. Columns
    other than `keys` and `text` are ignored.
    """
    text = coalesce("text", lit(""))
    hashed = versions.select(
        struct(*map(named, keys)).alias("place"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    blob_refs = materialize(hashed.drop("text"))
    rule_ids = lit([rule.version for rule in rules])

    pending = materialize(_find_pending_blobs(blob_refs, ledger.read(), rule_ids))
    if not pending.isEmpty():
        ledger.append(_scan_blobs(hashed.join(pending, ["place", "blob"]), rules))

    joined = lookup(
        blob_refs, materialize(_aggregate_findings(ledger.read(), rule_ids)), "blob"
    )
    return joined.select(
        "place.*", "blob", coalesce("findings", array()).alias("findings")
    )


def _find_pending_blobs(
    blob_refs: DataFrame, entries: DataFrame, rule_ids: Column
) -> DataFrame:
    """Return one row key (`place`) per blob that has rules left to run, listed in `due`."""
    blobs = blob_refs.groupBy("blob").agg(F.min("place").alias("place"))
    scanned = entries.groupBy("blob").agg(
        flatten(collect_list("scanned")).alias("scanned")
    )
    pending_rules = array_except(rule_ids, coalesce("scanned", array())).alias("due")
    return (
        blobs.join(scanned, "blob", "left")
        .select("place", "blob", pending_rules)
        .filter(size("due") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into ledger entries. End offsets are a running sum of gap and match lengths."""
    matches = flatten(array(*map(_match_rule, rules))).alias("matches")
    blob_matches = blobs.select("blob", "due", matches).dropDuplicates(["blob"])
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = blob_matches.select(
        "blob", "due", inline_outer("matches")
    ).withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
    finding = struct((col("end") - col("length")).alias("start"), "rule", "end")
    return with_offsets.groupBy("blob", col("due").alias("scanned")).agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _match_rule(rule: Rule) -> Column:
    """Return a pending rule's matches with their length, preceding gap and `min_length` check."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, index: struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["whole"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    applies = array_contains("due", rule.version) & regexp_like("text", pattern)
    return when(applies, matches).otherwise(array())


def _aggregate_findings(entries: DataFrame, rule_ids: Column) -> DataFrame:
    """Return the current rules' sorted findings per blob, omitting blobs that have none."""
    findings = entries.select("blob", inline("findings"))
    ranked = findings.withColumn("order", array_position(rule_ids, col("rule"))).filter(
        "order > 0"
    )
    finding = struct(substring_index("rule", "@", 1).alias("kind"), "start", "end")
    sorted_findings = sort_array(
        collect_set(struct("start", "order", finding.alias("finding")))
    )
    return ranked.groupBy("blob").agg(sorted_findings["finding"].alias("findings"))
