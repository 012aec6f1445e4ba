"""Streaming ingestion of dump lines, shard members and whole shards."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shardloom.encoders import EncoderSpec
from shardloom.functions.names import SHARD_GLOB
from shardloom.operators.articles import (
    LINE_KEY,
    filter_articles,
    count_outcomes,
    parse_lines,
)
from shardloom.operators.members import decode_members, get_documents
from shardloom.operators.terms.counts import add_totals, compute_term_totals
from shardloom.operators.terms.statistics import TermStatistics
from shardloom.plans.embed import EmbeddingOutput, embed_archives
from shardloom.plans.waves import MAX_SHARDS_PER_WAVE, RunOptions
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.sources.tar_reader import ShardListing, list_shards
from shardloom.sources.versioned_table import VersionedTable
from shardloom.streaming.job import UNLIMITED_FILE_AGE, StreamJob

_LINE_SCHEMA = (
    "subfolder string, file_name string, line_no bigint, raw_line string, reason string, "
    "outcome string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RESUME_OPTIONS = RunOptions(resume=True)
# Finding empty files lists the whole folder, so do it only at startup and then at this interval.
_SWEEP_SECONDS = 3600


class LineIngestJob(StreamJob):
    """Routes a stream of dump lines to an article table and a quarantine table.

    Both are partitions of one file sink, as are the keys of empty records. Each line is therefore
    parsed once, and a micro-batch is committed atomically across all partitions.
    """

    def articles(self) -> DataFrame:
        return filter_articles(self._lines()).select(*LINE_KEY, "raw_line")

    def quarantine(self) -> DataFrame:
        return (
            self._lines()
            .filter("outcome = 'rejected'")
            .select(*LINE_KEY, "reason", "raw_line")
        )

    def accounts(self) -> DataFrame:
        """Return line counts by outcome for each file."""
        return count_outcomes(self._lines(), "subfolder", "file_name")

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(_LINE_SCHEMA).parquet(self._place("lines"))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_lines = parse_lines(stream).selectExpr(
            *LINE_KEY,
            "if(outcome = 'empty', NULL, raw_line) AS raw_line",
            "nullif(status, 'ok') AS reason",
            "outcome",
        )
        writer = parsed_lines.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self._place("lines"))


class VocabularyUpdater(StreamJob):
    """Incrementally updates term statistics from a stream of shard members.

    Counts are additive, so each micro-batch appends its own without needing state or earlier data.
    """

    def statistics(self) -> TermStatistics:
        return TermStatistics.from_totals(self._totals().read())

    def _totals(self) -> VersionedTable:
        schema = "term string, df bigint, n_occurrences bigint"
        return VersionedTable(self.spark, self._place("totals"), schema, add_totals)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def commit_term_totals(members: DataFrame, batch_id: int) -> None:
            self._totals().commit(
                compute_term_totals(get_documents(decode_members(members))), batch_id
            )

        return stream.writeStream.foreachBatch(commit_term_totals)


@dataclass(frozen=True)
class ShardWatcher(StreamJob):
    """Embeds each new tar shard in the ``watched`` folder. Shards must be added atomically."""

    watched: Location
    spec: EncoderSpec

    @property
    def output(self) -> EmbeddingOutput:
        """The output shards and the run log, which records failed shards."""
        return EmbeddingOutput(self.spark, self._place("embeddings"))

    def arrivals(self, max_shards: int = _RESUME_OPTIONS.shards_per_wave) -> DataFrame:
        """Return the job's input stream: the name and size of each new shard, without content."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(pathGlobFilter=SHARD_GLOB, maxFileAge=UNLIMITED_FILE_AGE)
            .option("maxFilesPerTrigger", min(max_shards, MAX_SHARDS_PER_WAVE))
            .load(storage.qualify(self.watched))
            .selectExpr("substring_index(path, '/', -1) AS shard", "length AS n_bytes")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        next_scan_time = time.monotonic()

        def embed_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal next_scan_time
            shards = batch_df.collect()
            if time.monotonic() >= next_scan_time:
                shards += self._unreported_empty_files()
                next_scan_time = time.monotonic() + _SWEEP_SECONDS
            listing = ShardListing(storage.qualify(self.watched), shards)
            folder = self.output.folder
            embed_archives(
                self.spark, listing, self.spec, folder, _RESUME_OPTIONS, all_new=True
            )

        storage.create_directory(self.output.folder)
        return stream.writeStream.foreachBatch(embed_batch)

    def _unreported_empty_files(self) -> list[tuple[str, int]]:
        """Return the zero-byte shards that are not yet in the run log.

        Spark's file source skips empty files, but they must still be reported as failed shards.
        """
        listing = list_shards(self.watched)
        empty_files = listing._replace(
            shards=[shard for shard in listing.shards if shard[1] == 0]
        )
        if not empty_files.shards:
            return []
        return (
            empty_files.to_frame(self.spark)
            .join(self.output.runs(), "shard", "anti")
            .collect()
        )
