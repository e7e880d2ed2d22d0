"""Incremental secret scanning over file history, backed by a ledger of completed scans.

Each file version is a blob, addressed by the SHA-256 of its content. The ledger records which rule
versions have been applied to each blob, and their findings. A scan runs only the missing rules,
once per blob regardless of how many paths and revisions contain it, and joins the findings back to
all of them. The ledger stores offsets, never the secret values.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_batches, quoted
from tallyhouse.operators.joins import lookup_join, approx_filter_by_keys
from tallyhouse.sources.folders import StorageDirectory, materialise

_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex detection rule whose capture ``group`` must have at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. A match that is too short is dropped, not retried.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule triggers a rescan."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` code point offsets of each secret, end exclusive."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("web_token", r"eyJ[\w-]+(\.eyJ[\w-]+\.[\w-]+|)", min_length=20, group=1),
    SecretRule("url_login", r"://[^\s:/@]+:([^\s/@]+)@", min_length=4, group=1),
)


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class SecretLedger:
    """A scan ledger stored in a shared directory, which does not have to exist yet.

    The ledger is append-only and each entry is self-contained, so failed or concurrent scans can
    at worst repeat some work.

    The input ``versions_df`` has one row per file version, with its text and the ``keys`` that
    identify it, such as path and revision. Null text is treated as empty, and texts are scanned in
    full. Keys may be null or duplicated. Other columns are ignored, and empty input is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the ``rules`` versions run and their ``findings``."""
        if not StorageDirectory(self._spark, self._path).exists():
            return self._spark.range(0).selectExpr(
                f"inline(array(CAST(NULL AS struct<{_ENTRY_SCHEMA}>)))"
            )
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._path)

    def scan(
        self, versions_df: DataFrame, keys: Sequence[str], text_column: str = "text"
    ) -> DataFrame:
        """Update the ledger and return each row's ``keys`` and ``secrets``.

        Secrets have ``kind``, ``start`` and ``end`` fields, sorted by start and then rule order.
        """
        text = F.col(text_column)
        key = F.struct(*map(quoted, keys))
        hashed_df = versions_df.select(
            key.alias("key"), _content_hash(text).alias("blob"), text.alias("text")
        )
        blob_refs_df = materialise(hashed_df.drop("text"), "blobs")
        blobs_df = blob_refs_df.groupBy("blob").agg(
            F.min(F.xxhash64("key")).alias("holder"), F.count("*").alias("count")
        )
        pending_df = materialise(self._unseen(blobs_df), "unseen-blobs")
        if n_pending := pending_df.count():
            n_rows, n_distinct = blob_refs_df.selectExpr(
                "count(*)", "count(DISTINCT xxhash64(blob, key))"
            ).first()
            self._record(
                pending_df,
                hashed_df,
                are_few=2 * n_pending < n_rows,
                rows_repeat=n_distinct < n_rows,
            )

        secrets_df = materialise(self._secrets(), "secrets")
        secrets = F.coalesce("secrets", F.array()).alias("secrets")
        return lookup_join(blob_refs_df, secrets_df, ["blob"], counts=blobs_df).select(
            "key.*", secrets
        )

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with the ``rules`` not yet applied to each."""
        applied_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.array_except(
            F.lit(list(self._rules)), F.coalesce("seen", F.array())
        )
        joined_df = blobs_df.join(applied_df, "blob", "left").select(
            "blob", "holder", missing_rules.alias("rules")
        )
        return joined_df.where("size(rules) > 0")

    def _record(
        self,
        pending_df: DataFrame,
        hashed_df: DataFrame,
        *,
        are_few: bool,
        rows_repeat: bool,
    ) -> None:
        """Scan one representative row per pending blob and append the results to the ledger.

        If ``are_few``, rows are prefiltered to avoid shuffling texts that need no scan. Joining on
        the key hash (``holder``) spreads a blob's rows across partitions. Rows with duplicate keys
        would still cause skew, so if ``rows_repeat`` they are first deduplicated map-side.
        """
        candidates_df = hashed_df.select(
            "blob", F.xxhash64("key").alias("holder"), "text"
        )
        if are_few:
            join_key_hash = F.xxhash64("blob", "holder")
            candidates_df = approx_filter_by_keys(
                candidates_df, join_key_hash, pending_df.select(join_key_hash)
            )
        if rows_repeat:
            candidates_df = candidates_df.dropDuplicates(["blob", "holder"])
        texts_df = candidates_df.join(
            pending_df.hint("shuffle_hash"), ["blob", "holder"]
        ).drop("holder")
        entries_df = map_batches(
            texts_df, partial(_scan_blobs, self._rules), _ENTRY_SCHEMA
        )
        entries_df.write.mode("append").parquet(self._path)

    def _secrets(self) -> DataFrame:
        """Return the ``secrets`` found by the current rules, for each blob that has any."""
        rule_position = F.array_position(F.lit(list(self._rules)), F.col("rule")).cast(
            "int"
        )
        kinds = F.lit([rule.kind for rule in self._rules.values()])
        sorted_findings = F.array_sort(F.collect_set(F.struct("start", "place", "end")))

        def to_secret(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["place"]).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        return (
            self.entries()
            .selectExpr("blob", "inline(findings)")
            .withColumn("place", rule_position)
            .where("place > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_findings, to_secret).alias("secrets"))
        )


def _scan_blobs(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_text(
        text: pa.StringScalar, rule_versions: list[str]
    ) -> list[tuple[str, int, int]]:
        content = text.as_py() or ""
        return [
            (version, *span)
            for version in rule_versions
            for span in rules[version].spans(content)
        ]

    for batch in batches:
        findings = pa.array(
            map(scan_text, batch["text"], batch["rules"].to_pylist()),
            _FINDINGS_ARROW_TYPE,
        )
        yield pa.record_batch(
            {"blob": batch["blob"], "rules": batch["rules"], "findings": findings}
        )
