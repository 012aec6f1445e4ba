"""An inverted index of pages that is updated incrementally from newer dumps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, expr, lit, sha2

from shardloom.functions.text import terms
from shardloom.operators.skew import lookup
from shardloom.operators.terms.counts import compute_term_frequencies
from shardloom.operators.terms.inverted_index import hash_to_bucket, build_term_filter
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, checkpoint_preserving_partitioning
from shardloom.sources.versioned_table import VersionedTable, last_write_wins

_PAGES_SCHEMA = "url string, digest string, terms array<string>, deleted boolean"
_POSTINGS_SCHEMA = "term string, url string, tf bigint, deleted boolean, bucket int"
_ACTION_EXPR = """CASE WHEN old_digest IS NULL THEN 'insert' WHEN digest IS NULL THEN 'delete'
                  WHEN digest = old_digest THEN 'keep' ELSE 'update' END"""


@dataclass(frozen=True)
class PageIndex:
    """Postings partitioned by term hash, plus a table of each page's digest and terms."""

    postings: VersionedTable
    pages: VersionedTable
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: Location, n_buckets: int = 16
    ) -> PageIndex:
        """Open the index in ``folder`` or create an empty one. ``n_buckets`` is fixed at creation."""
        settings_path = storage.join(folder, "index.json")
        if storage.stat(settings_path) is None:
            storage.write_json(settings_path, {"n_buckets": n_buckets})
        merge = last_write_wins("bucket", "term", "url")
        return cls(
            VersionedTable(
                spark,
                storage.join(folder, "terms"),
                _POSTINGS_SCHEMA,
                merge,
                ("bucket",),
            ),
            VersionedTable(
                spark,
                storage.join(folder, "pages"),
                _PAGES_SCHEMA,
                last_write_wins("url"),
            ),
            storage.read_json(settings_path)["n_buckets"],
        )

    def refresh(self, pages: DataFrame) -> DataFrame:
        """Sync the index with ``pages``, which must have one row per url with its text.

        Returns the action taken for each url: insert, update, delete or keep. The pages table is
        committed last, so an interrupted refresh can be completed by rerunning it.
        """
        existing = self.pages.read().selectExpr(
            "url", "digest AS old_digest", "terms AS old_terms"
        )
        diff = checkpoint(
            pages.withColumn("digest", sha2("text", 256))
            .join(existing, "url", "full")
            .withColumn("action", expr(_ACTION_EXPR))
            .withColumn("text", expr("if(action = 'keep', NULL, text)"))
            .withColumn("old_terms", expr("if(action = 'keep', NULL, old_terms)"))
        )
        new_terms = array_distinct(terms("text"))
        changed = diff.filter("action != 'keep'").withColumn("terms", new_terms)
        if not changed.isEmpty():
            upserts = compute_term_frequencies(changed, ["url"]).withColumn(
                "deleted", lit(False)
            )
            tombstones = changed.selectExpr(
                "url",
                "explode(array_except(old_terms, terms)) AS term",
                "true AS deleted",
            )
            self.postings.commit(
                upserts.unionByName(tombstones, allowMissingColumns=True)
                .withColumn("bucket", hash_to_bucket("term", self.n_buckets))
                .hint("rebalance", "bucket")
                .sortWithinPartitions("bucket", "term")
            )
            self.pages.commit(changed.withColumn("deleted", expr("action = 'delete'")))
        return diff.select("url", "action")

    def read(self, only: Sequence[str] | None = None) -> DataFrame:
        """Return the term, url, tf and df of each posting.

        ``only`` restricts the result to the given terms and scans just their partitions.
        """
        if only is not None:
            postings = self.postings.read().filter(
                build_term_filter(only, self.n_buckets)
            )
        else:
            postings = (
                self._merged_by_page()
                if self.postings.version > 0
                else self.postings.read()
            )
        doc_frequencies = checkpoint(
            postings.groupBy("term").agg(count("*").alias("df"))
        )
        return lookup(
            postings.select("term", "url", "tf"),
            doc_frequencies,
            ["term"],
            frequency="df",
        )

    def _merged_by_page(self) -> DataFrame:
        """Return all current postings, merging versions with a single shuffle grouped by url.

        A refresh writes every term of a changed page, so only the page's latest commit is needed.
        """
        history = expr(
            "collect_list(struct(term, if(deleted, 0, tf) AS tf, version)) AS written"
        )
        pages = checkpoint_preserving_partitioning(
            self.postings.changes()
            .groupBy("url")
            .agg(history, F.max("version").alias("last"))
            .selectExpr(
                "url",
                "filter(written, row -> row.version = last AND row.tf > 0) AS held",
            )
            .selectExpr("url", "held.term", "held.tf")
        )
        return pages.selectExpr("url", "inline(arrays_zip(term, tf))")
