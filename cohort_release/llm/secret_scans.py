"""Incremental secret scanning over every version of every file, backed by a ledger of previous scans.

Each text is content-addressed by its SHA-256 hash (its *blob*). The ledger records which rule versions have scanned
each blob and what they found. A run scans only the (blob, rule version) pairs missing from the ledger, regardless
of how many paths and revisions share a blob, then joins the findings back to every row. A rerun therefore scans
nothing, a new revision scans one blob, and a changed rule reruns only that rule. The ledger stores offsets, never
secret values.

Only native DataFrame operations are used; no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from cohort_release.llm.frames import unique_column_name
from cohort_release.llm.spans import (
    select_by_index,
    find_matches,
    redact,
    resolve_nested_spans,
)
from cohort_release.operators.joins import Lookup, join_salted
from cohort_release.session import empty_table, stored
from cohort_release.sources.store import BatchStore

_LEDGER_ENTRY_SCHEMA = "blob binary, rules array<long>, findings array<struct<rule: long, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex ``pattern`` whose capture ``group`` must have at least ``min_length`` characters.

    Findings of a ``base`` rule are always reported. Other findings are dropped if nested inside another finding.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    base: bool = False

    @property
    def version(self) -> int:
        """Hash of the matching criteria, so changing them always produces a new version."""
        digest = hashlib.sha256(
            f"{self.min_length}|{self.group}|{self.pattern}".encode()
        ).digest()
        return int.from_bytes(digest[:8], signed=True)

    def accepts(self, value: Column) -> Column:
        captured = (
            regexp_extract(value, self.pattern, self.group) if self.group else value
        )
        return length(captured) >= self.min_length


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16, base=True),
    Rule("hex", r"[0-9a-f]{32,}", base=True),
)
# Published key and token formats. Each pattern starts with a literal prefix, which is fast to search for.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[0-9]{6,}-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    Rule("bearer", r"Bearer (?=[A-Za-z._~+/-]*+[0-9])[\w.~+/-]{20,}+=*"),
)


class BlobLedger:
    """A directory-backed scan ledger and its active rules. Each update is committed atomically as one batch."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError(
                "there must be at least one rule, and no two that match the same"
            )
        self._store = BatchStore(spark, path)
        self._rules = rules
        self._versions = array(*(lit(rule.version).cast("long") for rule in rules))

    def entries(self) -> DataFrame:
        """Return one row per blob and update, with the versions of the ``rules`` applied and their ``findings``."""
        return (
            empty_table(self._store.spark, _LEDGER_ENTRY_SCHEMA)
            if self._store.is_empty()
            else self._store.read("scans")
        )

    def scan(
        self, versions: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Update the ledger and return each row's ``keys`` (e.g. path and revision) and detected ``spans``.

        Null text is treated as empty and has no spans. Keys may be null, duplicate rows are preserved, and other
        columns are ignored.
        """
        joined_df = join_salted(
            self._update(versions, keys, text), self._findings(), "blob", "left"
        )
        return joined_df.select("place.*", coalesce("spans", array()).alias("spans"))

    def redact(
        self, versions: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Update the ledger and return all rows with secrets replaced by placeholders. Null text stays null."""
        hashes_df = self._update(versions, keys, text)
        blob_col = unique_column_name(versions, "blob")
        spans_col = unique_column_name(versions, "spans")
        keyed_df = versions.withColumn(blob_col, _blob_hash(col(text)))
        counts_df = hashes_df.select(col("blob").alias(blob_col), lit(1).alias("count"))
        joined_df = Lookup(self._findings().toDF(blob_col, spans_col), blob_col).join(
            keyed_df, "left", counts_df
        )
        return joined_df.withColumn(text, redact(col(text), col(spans_col))).drop(
            blob_col, spans_col
        )

    def _update(self, versions: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Run any pending scans and return each row's key struct (``place``) and content hash (``blob``)."""
        texts_df = versions.select(struct(*keys), _blob_hash(col(text)), text).toDF(
            "place", "blob", "text"
        )
        hashes_df = stored(texts_df.drop("text"), "blobs")
        seen_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        blobs_df = hashes_df.groupBy("blob").agg(
            F.min(_scan_order()).alias("ticket"), count("*").alias("copies")
        )
        blobs_df = stored(blobs_df.join(seen_df, "blob", "left"), "distinct-blobs")
        if not blobs_df.filter(size(self._unseen()) > 0).isEmpty():
            pending_df = self._due(texts_df, hashes_df, blobs_df).select(
                "blob", "text", self._unseen().alias("rules")
            )
            scans_df = pending_df.select(
                "blob",
                "rules",
                self._matches(col("text"), col("rules")).alias("findings"),
            )
            self._store.commit(scans=scans_df.distinct())
        return hashes_df

    def _unseen(self) -> Column:
        return array_except(self._versions, coalesce("seen", array()))

    def _due(
        self, texts_df: DataFrame, hashes_df: DataFrame, blobs_df: DataFrame
    ) -> DataFrame:
        """Return one row per blob that still needs scanning, with the rule versions already applied (``seen``).

        Either of two lookups identifies these rows: duplicated or previously scanned blobs (small on the first run),
        or pending blobs (small on incremental runs). Texts are shuffled only if both are too large to broadcast.
        The join key then includes ``ticket``, which avoids skew even when one blob has many duplicates.
        """
        is_pending = size(self._unseen()) > 0
        lookup_cols = ("blob", "ticket", "seen")
        duplicate_or_seen = Lookup(
            blobs_df.filter((col("copies") > 1) | col("seen").isNotNull()).select(
                *lookup_cols
            ),
            "blob",
        )
        if duplicate_or_seen.is_small:
            is_representative = col("ticket").isNull() | (
                col("ticket") == _scan_order()
            )
            return duplicate_or_seen.join(texts_df, "left").filter(
                is_representative & is_pending
            )
        counts_df = hashes_df.withColumns({"ticket": _scan_order(), "count": lit(1)})
        pending = Lookup(
            blobs_df.filter(is_pending).select(*lookup_cols), ["ticket", "blob"]
        )
        return pending.join(
            texts_df.withColumn("ticket", _scan_order()), counts=counts_df
        )

    def _matches(self, text: Column, pending_rules: Column) -> Column:
        conditions = [
            array_contains(pending_rules, lit(rule.version).cast("long"))
            for rule in self._rules
        ]
        accepted = F.filter(
            find_matches(text, [rule.pattern for rule in self._rules], conditions),
            lambda match: select_by_index(
                match["pattern"], [rule.accepts(match["value"]) for rule in self._rules]
            ),
        )
        return transform(
            accepted,
            lambda match: struct(
                self._versions[match["pattern"]].alias("rule"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )

    def _findings(self) -> DataFrame:
        """Return the active rules' ``spans`` for each ``blob`` with findings. Retired rules are excluded."""
        kinds, base_flags = (
            lit([getattr(rule, name) for rule in self._rules])
            for name in ("kind", "base")
        )

        def to_span(finding: Column) -> Column:
            rank = (array_position(self._versions, finding["rule"]) - 1).cast("int")
            enriched = finding.withField("kind", get(kinds, rank)).withField(
                "base", get(base_flags, rank)
            )
            return enriched.withField("rank", rank)

        entries_df = self.entries().filter(size("findings") > 0)
        blobs_df = entries_df.groupBy("blob").agg(
            flatten(collect_list("findings")).alias("findings")
        )
        active_spans = F.filter(
            transform("findings", to_span), lambda span: span["rank"] >= 0
        )
        return stored(
            blobs_df.select("blob", resolve_nested_spans(active_spans).alias("spans")),
            "findings",
        )


def _blob_hash(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _scan_order() -> Column:
    """Return the tie-breaker hash (``ticket``). Among rows sharing a blob, the one with the lowest value is scanned."""
    return xxhash64("blob", "place")
