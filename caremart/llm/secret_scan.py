"""Incremental secret scanning across every version of every file.

A blob is text content addressed by its SHA-256. The scan cache records which rule versions have
run on each blob, along with their findings. A scan therefore processes only new blobs and new or
updated rules, while its result still covers every path that contains a blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.files import Folder
from caremart.functions import alias_columns
from caremart.llm.spans import RegexSearch, find_spans
from caremart.operators.lookup import Lookup
from caremart.scratch import materialize, materialize_with_metrics, temporary_steps

_SCAN_CACHE_SCHEMA = """
    blob_id string, rules array<string>, findings array<struct<rule string, start long, end long>>
"""


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one credential type. Bump `version` on any change to trigger a rescan.

    Attributes:
        regex: Java regular expression. A finding spans the entire match.
        keyword: Substring present in every match, used as a fast prefilter.
        group, shortest: A match is dropped if capture `group` has fewer than `shortest` characters.
    """

    kind: str
    regex: str
    keyword: str = ""
    group: int = 0
    shortest: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def accepts(self, matched: Column) -> Column:
        secret = (
            F.regexp_extract(matched, self.regex, self.group) if self.group else matched
        )
        return F.length(secret) >= self.shortest


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA", shortest=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus the published formats of widely used credentials.
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]*+-----END [A-Z ]{11,31}-----)?",
        "PRIVATE KEY",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretRule("google_key", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}+=*", "Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", "://"),
)


class SecretScanCache:
    """Parquet-backed cache of blob scan results, created on first use.

    Each row holds a blob ID, the rules that were run on it and their findings. Rows are
    self-contained, so a scan that fails midway can be retried without data loss. The cache
    stores offsets only, never the secrets themselves.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        """Return all cache entries as `blob_id`, `rules` and `findings`."""
        if not Folder(self.spark, self.path).exists(""):
            null_entry = F.lit(None).cast(f"struct<{_SCAN_CACHE_SCHEMA}>")
            return (
                self.spark.range(0).select(null_entry.alias("entry")).select("entry.*")
            )
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self.path)

    def scan(
        self,
        file_versions: DataFrame,
        location_cols: Sequence[str] = ("path", "version"),
        rules: Sequence[SecretRule] = STANDARD_RULES,
    ) -> DataFrame:
        """Update the cache from the `text` of all file versions and return the findings for each.

        Returns one row per input row, including duplicates and null locations, with `location_cols`,
        `blob_id` and `findings`, a sorted array of (`start`, `end`, `kind`). Only findings from the
        given rule versions are included. Null text is treated as empty, and extra columns are
        ignored. Text is never truncated, and empty input returns no rows.
        """
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give one or more rules, each of another kind")
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        blobs = file_versions.select(
            F.struct(*location_cols).alias("place"),
            F.sha2(text, 256).alias("blob_id"),
            text.alias("text"),
        )
        manifest = materialize(blobs.drop("text"))
        with temporary_steps(self.spark):
            self._scan_unseen(blobs, manifest, rules)
        results = self._findings(rules).join(
            manifest, "blob_id", how="left", spread_by=["place"]
        )
        return results.selectExpr(
            "place.*", "blob_id", "coalesce(findings, array()) AS findings"
        )

    def _scan_unseen(
        self, blobs: DataFrame, manifest: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        pending, metrics = materialize_with_metrics(
            self._pending(manifest, rules), pairs="sum(size(rules))"
        )
        if not metrics["row_count"]:
            return
        blobs_to_scan = (
            Lookup(pending, metrics["pairs"])
            .join(blobs, "blob_id", spread_by=["place"], origin=manifest)
            .drop("place")
            .dropDuplicates(["blob_id"])
        )
        new_entries = pending.join(_scan_blobs(blobs_to_scan, rules), "blob_id", "left")
        new_entries.write.mode("append").parquet(self.path)

    def _pending(self, manifest: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs with cache misses, each with the `rules` that have not yet run on it."""
        cached_rules = (
            self.entries()
            .groupBy("blob_id")
            .agg(*alias_columns(seen="flatten(collect_set(rules))"))
        )
        rule_keys = F.lit([rule.key for rule in rules])
        return (
            manifest.select("blob_id")
            .distinct()
            .join(cached_rules, "blob_id", "left")
            .select(
                "blob_id",
                F.array_except(rule_keys, F.coalesce("seen", F.array())).alias("rules"),
            )
            .filter("size(rules) > 0")
        )

    def _findings(self, rules: Sequence[SecretRule]) -> Lookup:
        kind_by_key = F.create_map(
            *(F.lit(value) for rule in rules for value in (rule.key, rule.kind))
        )
        findings, metrics = materialize_with_metrics(
            self.entries()
            .select("blob_id", F.inline("findings"))
            .withColumn("kind", F.try_element_at(kind_by_key, F.col("rule")))
            .filter("kind IS NOT NULL")
            .groupBy("blob_id")
            .agg(
                *alias_columns(
                    findings="sort_array(collect_set(struct(start, end, kind)))"
                )
            ),
            total="coalesce(sum(size(findings)), 0)",
        )
        return Lookup(findings, metrics["total"])


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the rules in each blob's `rules` column and return `findings` for blobs with matches."""

    def build_search(rule: SecretRule) -> RegexSearch:
        is_pending = F.array_contains("rules", rule.key)
        return RegexSearch(
            rule.key, rule.regex, is_pending & F.col("text").contains(rule.keyword)
        )

    match_checks = (
        F.when(F.col("kind") == rule.key, rule.accepts(F.col("matched")))
        for rule in rules
    )
    return (
        find_spans(blobs, "blob_id", [build_search(rule) for rule in rules])
        .filter(F.coalesce(*match_checks))
        .groupBy("blob_id")
        .agg(*alias_columns(findings="collect_list(struct(kind AS rule, start, end))"))
    )
