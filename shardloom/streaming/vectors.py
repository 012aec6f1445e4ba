"""Streaming jobs that index incoming vectors and match them against saved queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shardloom.operators.search.retrieval import find_close_matches
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.operators.vectors import filter_invalid_vectors, filter_valid_vectors
from shardloom.plans.vector_store import open_vector_quarantine
from shardloom.streaming.job import StreamJob


@dataclass(frozen=True)
class IndexUpdater(StreamJob):
    """Upserts incoming vectors into the index in ``folder``. Must be the index's only writer."""

    dimension: int

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        index = VectorIndex.load(self.spark, self.folder)

        # Both writes are idempotent, so replaying a micro-batch is safe.
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            open_vector_quarantine(self.spark, self.folder).add_new(
                filter_invalid_vectors(batch_df, self.dimension)
            )
            index.upsert(filter_valid_vectors(batch_df, self.dimension))

        return stream.writeStream.foreachBatch(upsert_batch)


@dataclass(frozen=True)
class StandingQueryMatcher(StreamJob):
    """Emits one alert per query and document when an incoming vector is similar to the query.

    A document may be re-embedded at any time, so every alert key stays in state for deduplication.
    """

    queries: DataFrame
    dimension: int
    closeness: float = 0.9

    def alerts(self) -> DataFrame:
        reader = self.spark.read.schema("query_id bigint, doc_id bigint")
        return reader.parquet(self._place("alerts"))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        queries, vectors = (
            filter_valid_vectors(df, self.dimension) for df in (self.queries, stream)
        )
        alerts = find_close_matches(queries, vectors, self.closeness)
        return alerts.writeStream.format("parquet").option(
            "path", self._place("alerts")
        )
