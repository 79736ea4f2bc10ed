"""Secret scanning with an incremental ledger of content-addressed blobs. No Python runs on executors.

Each document version is a blob, identified by the SHA-256 of its text. The ledger records which
rule versions have scanned each blob, along with their findings. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every row with
that blob ID. The ledger stores offsets only, never the secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.expressions import (
    column,
    let,
    anonymize_columns,
    restore_column_names,
    text_or_empty,
)
from pricewright.llm.staging import join_with_aggregate, eager_shuffle_cleanup, stage
from pricewright.runtime import files
from pricewright.runtime.scratch import new_scratch_path

LEDGER_SCHEMA = """blob_id string, versions array<string>,
    findings array<struct<version: string, start: long, end: long>>"""

# Maximum number of (blob, rule version) pairs to broadcast. Larger inputs use a sort-merge join.
_MAX_BROADCAST_PAIRS = 500_000


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported as a finding if its capture
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that editing a rule triggers a rescan of all blobs."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,256}+@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only Parquet table of scan results.

    Rows are self-contained and duplicates are ignored, so the ledger stays valid after interrupted,
    retried or overlapping scans.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules or len(set(rules)) < len(rules):
            raise ValueError("A ledger needs at least one rule, and none twice")
        self._spark = spark
        self._path = str(path)
        self._rules = rules
        self._versions = F.array(*(F.lit(rule.version) for rule in rules))

    def read(self) -> DataFrame:
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def update(self, docs: DataFrame, text_col: str = "text") -> None:
        """Scan each distinct text once with the rule versions not yet applied to it, and append the results."""
        blobs = docs.select(
            _blob_id(text_col).alias("blob_id"), text_or_empty(text_col).alias("text")
        )
        with eager_shuffle_cleanup(self._spark):
            _scan_blobs(self._pending(blobs), self._rules).write.mode("append").parquet(
                self._path
            )

    def _pending(self, blobs: DataFrame) -> DataFrame:
        """Return the deduplicated blobs that at least one rule version has not scanned.

        If there are few enough, a broadcast join avoids shuffling the text of the other blobs.
        """
        distinct_blobs = blobs.dropDuplicates(["blob_id"])
        if not files.exists(self._spark, self._path):
            return distinct_blobs.withColumn("versions", self._versions)
        unscanned = stage(
            self._unseen(distinct_blobs.select("blob_id")), "unseen-blobs"
        )
        if unscanned.count() * len(self._rules) <= _MAX_BROADCAST_PAIRS:
            return blobs.join(F.broadcast(unscanned), "blob_id").dropDuplicates(
                ["blob_id"]
            )
        return distinct_blobs.join(unscanned.hint("merge"), "blob_id")

    def _unseen(self, blob_ids: DataFrame) -> DataFrame:
        scanned = (
            self.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_set("versions")).alias("seen"))
        )
        missing_versions = F.coalesce(
            F.array_except(self._versions, "seen"), self._versions
        ).alias("versions")
        joined = blob_ids.join(scanned.hint("merge"), "blob_id", "left")
        return joined.select("blob_id", missing_versions).filter(F.size("versions") > 0)

    def attach_findings(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``blob_id`` and a ``secrets`` column with the blob's recorded findings for the current rules."""
        kinds = F.array(*(F.lit(rule.kind) for rule in self._rules))
        findings = self.read().select("blob_id", F.inline("findings"))
        indexed = findings.withColumn(
            "rule_no",
            F.array_position(self._versions, F.col("version")).cast("int") - 1,
        )
        secrets = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule_no", "end"))),
            lambda span: F.struct(
                kinds[span.rule_no].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        secrets_by_blob = (
            indexed.filter("rule_no >= 0")
            .groupBy("blob_id")
            .agg(secrets.alias("secrets"))
        )
        keyed_docs = docs.withColumn("blob_id", _blob_id(text_col)).drop("secrets")
        joined = join_with_aggregate(keyed_docs, secrets_by_blob, ["blob_id"], "left")
        return joined.select(
            *map(column, keyed_docs.columns),
            F.coalesce("secrets", F.array()).alias("secrets"),
        )


def scan_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``secrets`` to every row.

    ``secrets`` is an array of (``kind``, ``start``, ``end``) structs, sorted by start and then by
    rule. Offsets are zero-based, end-exclusive and measured in code points. Texts are scanned in
    full, nulls are treated as empty strings, and duplicate texts are scanned only once. If
    ``ledger_path`` is omitted, a new ledger is created in the shared scratch directory.
    """
    spark = docs.sparkSession
    ledger = SecretLedger(
        spark, ledger_path or new_scratch_path(spark, "secret-ledger"), rules
    )
    ledger.update(docs, text_col)
    return ledger.attach_findings(docs, text_col)


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text_col: str = "text",
    *,
    length: str | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with one placeholder, keeping all rows and columns.

    If ``length`` names a column, it is set to the new character count on redacted rows. All other
    rows, including those with null text, are unchanged.
    """
    df, aliases = anonymize_columns(docs)
    content = F.col(aliases[text_col])
    has_secrets = F.size("secrets") > 0
    redacted = F.when(
        has_secrets, _redact_text(content, F.col("secrets"), placeholder)
    ).otherwise(content)
    df = scan_secrets(df, ledger_path, rules, aliases[text_col]).withColumn(
        aliases[text_col], redacted
    )
    if length:
        df = df.withColumn(
            aliases[length],
            F.when(has_secrets, F.length(content)).otherwise(F.col(aliases[length])),
        )
    return df.select(restore_column_names(aliases))


def _redact_text(text: Column, secrets: Column, placeholder: str) -> Column:
    # With starts and ends sorted independently, gaps between secrets occur exactly where the next start exceeds an end.
    ends = F.array_prepend(F.sort_array(secrets["end"]), F.lit(0))
    starts = F.array_append(F.sort_array(secrets["start"]), F.length(text).cast("long"))
    gaps = F.zip_with(
        ends,
        starts,
        lambda end, start: F.struct(end.alias("first"), start.alias("after")),
    )
    retained = F.filter(
        gaps, lambda gap, i: (gap.first < gap.after) | (i == 0) | (i == F.size(secrets))
    )

    def slice_text(chars: Column, gap: Column) -> Column:
        gap_chars = F.transform(
            F.sequence(gap.first, gap.after - 1), lambda i: chars[i]
        )
        return F.when(gap.first < gap.after, F.array_join(gap_chars, "")).otherwise("")

    parts = let(
        F.split(text, ""),
        lambda chars: F.transform(retained, lambda gap: slice_text(chars, gap)),
    )
    return F.array_join(parts, placeholder)


def _blob_id(text_col: str) -> Column:
    return F.sha2(text_or_empty(text_col), 256)


def _find_matches(rule: Rule) -> Column:
    """Return each match's length, its end offset relative to the previous match's end, and whether it is a finding."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group)

    def build_match_struct(match: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("version"),
            F.length(match.whole).alias("length"),
            (F.length(match.gap) + F.length(match.whole)).alias("step"),
            (F.length(match.value) >= rule.min_length).alias("is_finding"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        zipped = F.arrays_zip(
            gaps, matches, extract_group(rule.group) if rule.group else matches
        )
        match_parts = zipped.cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(match_parts, build_match_struct))

    return F.when(
        F.array_contains("versions", rule.version),
        let(extract_group(0), locate_matches),
    )


def _scan_blobs(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan distinct blobs and return their ledger rows.

    Offsets are computed as running sums, so the cost is linear in the text length.
    """
    matches = F.flatten(F.array_compact(F.array(*map(_find_matches, rules))))
    exploded = pending.select(
        "blob_id", "versions", F.posexplode_outer(matches).alias("match_no", "match")
    )
    window = (
        Window.partitionBy("blob_id", "version")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = exploded.select("blob_id", "versions", "match_no", "match.*").withColumn(
        "end", F.sum("step").over(window)
    )
    finding = F.when(
        F.col("is_finding"), F.struct("version", F.expr("end - length AS start"), "end")
    )
    return spans.groupBy("blob_id", "versions").agg(
        F.collect_list(finding).alias("findings")
    )
