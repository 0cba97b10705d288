"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

``token_ledger`` is append-only. An insert adds a positive entry, a delete retracts the document's current
counts, and an update does both. Each batch's entries are aggregated into ``token_totals``, so only changed
texts are tokenized. ``token_batches`` records each batch. Commits are atomic across all three tables and
idempotent: a failed batch leaves no partial writes, and a replayed batch is skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
)

from mergemart.llm.tokenization import Tokenizer
from mergemart.sources.store import Store
from mergemart.sources.tables import Table

_GROUP_KEYS = ("source", "lang", "tokenizer")
_MEASURES = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_DDL = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"

TOKEN_LEDGER = Table("token_ledger", f"document string, {_TOTALS_DDL}, batch_id string")
TOKEN_TOTALS = Table("token_totals", _TOTALS_DDL)
TOKEN_BATCHES = Table(
    "token_batches",
    "batch_id string, n_entries bigint, n_tokens bigint, committed_at timestamp",
)


@dataclass(frozen=True)
class TokenRollup:
    """Maintains the three token tables in ``store``. The other fields are column names in the input documents."""

    store: Store
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"
    lang: str = "lang"

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        tokenizers: Sequence[Tokenizer] = (),
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` was already committed.

        Each row of ``upserts`` is counted with each of ``tokenizers``, replacing its key's previous count for
        that version. Keys in ``deletes`` are removed from all versions before the upserts are applied; unknown
        keys are ignored. Rows that share a key, including null, are all counted and are replaced together.
        A null text counts as a document with zero tokens, and a null source or language forms its own group.
        """
        if upserts is not None and not tokenizers:
            raise ValueError("upserts need at least one tokenizer")
        with self.store.transaction():
            if (
                not self.store.read(TOKEN_BATCHES)
                .filter(col("batch_id") == batch_id)
                .isEmpty()
            ):
                return False
            new_counts = (
                TOKEN_LEDGER.empty(self.store.spark)
                if upserts is None
                else self._count(upserts, tokenizers)
            )
            deltas = new_counts.unionByName(
                self._retractions(new_counts, deletes), allowMissingColumns=True
            )
            entries = self.store.hold(
                _sum_signed_entries(deltas, "document", *_GROUP_KEYS)
            )
            metric_exprs = {"n_tokens": coalesce(F.sum("n_tokens"), lit(0))}
            metrics = self.store.append(
                TOKEN_LEDGER,
                entries.withColumn("batch_id", lit(batch_id)),
                metric_exprs,
            ).measured
            if metrics["row_count"]:
                self.store.replace(
                    TOKEN_TOTALS,
                    _sum_signed_entries(
                        self.totals().unionByName(entries.drop("document")),
                        *_GROUP_KEYS,
                    ),
                )
            self._record(batch_id, metrics["row_count"], metrics["n_tokens"])
            return True

    def totals(self) -> DataFrame:
        """Return document, token and byte counts by source, language and tokenizer version, omitting empty groups."""
        return self.store.read(TOKEN_TOTALS)

    def document_counts(self) -> DataFrame:
        """Return the current counts per document key, cast to string. These sum to ``totals``."""
        return _sum_signed_entries(
            self.store.read(TOKEN_LEDGER), "document", *_GROUP_KEYS
        )

    def _count(self, docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
        tokenizers_by_version = {
            tokenizer.version: tokenizer for tokenizer in tokenizers
        }
        count_exprs = [
            struct(
                lit(version).alias("tokenizer"),
                tokenizer.count(self.text).alias("n_tokens"),
            )
            for version, tokenizer in tokenizers_by_version.items()
        ]
        doc_counts = docs.select(
            col(self.key).cast("string").alias("document"),
            col(self.source).cast("string").alias("source"),
            col(self.lang).cast("string").alias("lang"),
            lit(1).cast("long").alias("n_documents"),
            coalesce(octet_length(self.text), lit(0)).cast("long").alias("n_bytes"),
            array(count_exprs).alias("counts"),
        )
        return self.store.hold(doc_counts.select("*", inline("counts")).drop("counts"))

    def _record(self, *summary: object) -> None:
        row = self.store.spark.range(1, numPartitions=1).select(
            *map(lit, summary), current_timestamp()
        )
        self.store.append(TOKEN_BATCHES, row.toDF(*TOKEN_BATCHES.columns))

    def _retractions(
        self, new_counts: DataFrame, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the ledger entries superseded by this batch, with their measures negated."""
        # Wrap the key in a struct to make the join null-safe.
        join_key = struct("document").alias("identity")
        changed_keys = new_counts.select(join_key, "tokenizer")
        if deletes is not None:
            deleted_keys = deletes.select(
                col(self.key).cast("string").alias("document")
            ).select(join_key)
            changed_keys = changed_keys.unionByName(
                deleted_keys, allowMissingColumns=True
            )
        changes_by_key = changed_keys.groupBy("identity").agg(
            bool_or(isnull("tokenizer")).alias("deleted"),
            collect_set("tokenizer").alias("recounted"),
        )
        entries = (
            self.store.read(TOKEN_LEDGER)
            .select("*", join_key)
            .join(changes_by_key, "identity")
        )
        superseded = entries.filter(
            col("deleted") | array_contains("recounted", col("tokenizer"))
        )
        return superseded.select(
            "document", *_GROUP_KEYS, *[(-col(name)).alias(name) for name in _MEASURES]
        )


def _sum_signed_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum signed entries by ``keys``, dropping groups whose measures all net to zero."""
    sums = entries.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _MEASURES])
    return sums.filter(" OR ".join(f"{name} != 0" for name in _MEASURES))
