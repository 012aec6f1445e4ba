"""Embed a corpus: one vector per document, and one output shard per input shard.

Members are validated before encoding, so no encoder time is spent on a shard that fails validation.
Normal-sized shards are encoded in the partition that read them. Only oversized shards are split
into segments and shuffled, which keeps all executors busy when shard sizes are skewed.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from shardloom.encoders import EncoderSpec
from shardloom.functions import array_literal
from shardloom.functions.names import EMBEDDINGS_SUFFIX, output_shard_name
from shardloom.operators.members import get_bad_members, decode_members
from shardloom.operators.ordering import BLOCK_ROWS, number_rows_by_group
from shardloom.operators.token_batches import compute_padding_by_shard
from shardloom.plans.shard_encoding import encode_shards
from shardloom.plans.waves import (
    DEFAULT_RUN_OPTIONS,
    RunOptions,
    Wave,
    get_reports_dir,
    run_in_waves,
)
from shardloom.runtime import storage
from shardloom.runtime.batches import iter_rows
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import cached, checkpoint, estimate_task_count
from shardloom.sources.embedding_shards import read_embedding_shards
from shardloom.sources.partitioned_tables import overwrite_table
from shardloom.sources.run_log import RUNS, RunLog
from shardloom.sources.tar_reader import (
    ShardListing,
    resolve_input_shards,
    read_archives,
)
from shardloom.sources.versioned_table import VersionedTable

_BAD_MEMBERS_SCHEMA = (
    "shard string, member_pos bigint, member_name string, reason string, content binary"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmbeddingOutput:
    """A directory of output shards from a single encoder, with its run logs and reports."""

    spark: SparkSession
    folder: Location

    def records(self) -> DataFrame:
        """Read all output records, excluding shards whose latest run failed."""
        return read_embedding_shards(
            self.spark, self.folder, without=self.outdated_outputs()
        )

    def failed_shards(self) -> DataFrame:
        """Return shards whose latest run ended without output, with the reason in ``failure``."""
        latest_runs = self.runs().groupBy("shard").agg(max_by("failure", "started_at"))
        return latest_runs.toDF("shard", "failure").filter("failure IS NOT NULL")

    def outdated_outputs(self) -> set[str]:
        """Return the output names of failed shards. Any such file is left from an earlier run."""
        return {
            row[0]
            for row in self.failed_shards().select(output_shard_name("shard")).collect()
        }

    def runs(self) -> DataFrame:
        """Return one row per shard attempt, including attempts still in progress."""
        return self._log.runs(self.spark)

    def batch_timings(self) -> DataFrame:
        """Return one timing record per completed batch of the logged runs."""
        return self._log.batch_timings(self.spark)

    def report_padding(self) -> DataFrame:
        """Write, log and return the ``compute_padding_by_shard`` report for token-budget output."""
        report = checkpoint(compute_padding_by_shard(self.records()))
        overwrite_table(report, get_reports_dir(self.folder), "padding.parquet")
        totals = report.agg(F.sum("padding_saved"), F.sum("plain_padding")).first()
        _log.info(
            "%s: the token budget saved %s of %s tokens of padding",
            self.folder,
            *totals,
        )
        return report

    @property
    def quarantine(self) -> VersionedTable:
        """The deduplicated table of bad members, with their raw bytes and rejection reason."""
        quarantine_dir = storage.join(get_reports_dir(self.folder), "quarantine")
        return VersionedTable(self.spark, quarantine_dir, _BAD_MEMBERS_SCHEMA)

    def claim_for(self, spec: EncoderSpec) -> None:
        """Register the encoder for this directory, or raise if a different one is registered."""
        marker_path = storage.join(get_reports_dir(self.folder), "encoder.json")
        if storage.stat(marker_path) is None:
            storage.write_json(marker_path, spec.label)
        if (label := storage.read_json(marker_path)) != spec.label:
            raise ValueError(f"the shards in {self.folder} were embedded by {label}")
        self._log.create()

    def plan_runs(
        self, wave: Wave, shard_stats: DataFrame, spec: EncoderSpec
    ) -> list[dict]:
        """Return the wave's runs that can proceed. Runs with a ``failure`` are logged and skipped.

        ``shard_stats`` has n_samples, n_documents, n_bad and failure for each shard with any rows.
        """
        run_metadata = {
            "run_id": shiftrightunsigned(xxhash64(lit(uuid.uuid4().hex), "shard"), 1),
            "output_shard": output_shard_name("shard"),
            "batch_size": lit(spec.batch_size),
            "half_precision": lit(spec.float16),
            "encoder": lit(spec.label),
            "started_at": lit(time.time_ns() // 1000),
        }
        stats_by_shard = {
            row["shard"]: row for row in shard_stats.toArrow().to_pylist()
        }
        empty_stats = {"n_samples": 0, "n_documents": 0, "n_bad": 0, "failure": None}
        shards = wave.shards.select("shard").withColumns(run_metadata).collect()
        runs = [
            row.asDict() | stats_by_shard.get(row.shard, empty_stats) for row in shards
        ]
        with closing(self._log.writer(RUNS)) as log:
            for run in runs:
                if run["failure"]:
                    log.write(**run)
        return [run for run in runs if not run["failure"]]

    def write(self, members: DataFrame, runs: list[dict], spec: EncoderSpec) -> None:
        encode_shards(members, runs, spec, self.folder, self._log)

    @property
    def _log(self) -> RunLog:
        return RunLog(storage.join(get_reports_dir(self.folder), "log"))


def embed_corpus(
    spark: SparkSession,
    path: Location,
    spec: EncoderSpec,
    output_dir: Location | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    skip_bad_members: bool = False,
) -> EmbeddingOutput:
    """Embed every ``data*.tar`` in the directory ``path``, or the single tar file it points to.

    The output defaults to ``FOLDER_embeddings``, a sibling of the input directory. A shard produces
    no output if it is unreadable, if the encoder fails on it, or if it has a bad member and
    ``skip_bad_members`` is not set. The remaining shards are still processed.
    """
    listing = resolve_input_shards(path)
    output_dir = output_dir or listing.folder + EMBEDDINGS_SUFFIX
    if storage.is_same_location(path, output_dir):
        raise ValueError(
            "outputs in the input folder would be taken for shards by the next run"
        )
    return embed_archives(spark, listing, spec, output_dir, options, skip_bad_members)


def embed_archives(
    spark: SparkSession,
    listing: ShardListing,
    spec: EncoderSpec,
    output_dir: Location,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    skip_bad_members: bool = False,
    all_new: bool = False,
) -> EmbeddingOutput:
    """Like ``embed_corpus``, but for an explicit list of archives.

    Set ``all_new`` if no archive has a stale output, to skip reading the run log when resuming.
    """

    def read_wave(wave: Wave) -> DataFrame:
        shards = ShardListing(listing.folder, list(iter_rows([wave.rows])))
        return decode_members(read_archives(spark, shards))

    job = _EmbeddingJob(
        EmbeddingOutput(spark, output_dir), spec, skip_bad_members, read_wave
    )
    return job.run(listing.to_frame(spark), options, all_new)


def embed_members(
    members: DataFrame,
    spec: EncoderSpec,
    output_dir: Location,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    skip_bad_members: bool = False,
) -> EmbeddingOutput:
    """Like ``embed_corpus``, but for shards stored as a table with one row per member."""

    def read_wave(wave: Wave) -> DataFrame:
        return decode_members(
            wave.part_of(members, "shard").selectExpr("*", "string(NULL) fault")
        )

    job = _EmbeddingJob(
        EmbeddingOutput(members.sparkSession, output_dir),
        spec,
        skip_bad_members,
        read_wave,
    )
    n_bytes = zeroifnull(F.sum(octet_length("content"))).alias("n_bytes")
    return job.run(members.groupBy("shard").agg(n_bytes), options)


def embed_table(
    docs: DataFrame,
    spec: EncoderSpec,
    output_dir: Location,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> EmbeddingOutput:
    """Like ``embed_corpus``, but for a table such as corpus_docs. Null text is treated as empty.

    Records keep their doc_id, which also breaks ties between equal positions.
    """

    def read_wave(wave: Wave) -> DataFrame:
        valid_member_exprs = (
            "'ok' AS status",
            "binary(NULL) AS content",
            "string(NULL) AS fault",
        )
        return (
            wave.part_of(docs, "shard")
            .fillna({"text": ""})
            .selectExpr("*", *valid_member_exprs)
        )

    job = _EmbeddingJob(
        EmbeddingOutput(docs.sparkSession, output_dir), spec, False, read_wave
    )
    n_bytes = zeroifnull(F.sum(octet_length("text"))).alias("n_bytes")
    return job.run(docs.groupBy("shard").agg(n_bytes), options)


@dataclass(frozen=True)
class _EmbeddingJob:
    """Embeds shards in waves. ``read_wave`` returns the decoded members of a wave's shards."""

    output: EmbeddingOutput
    spec: EncoderSpec
    skip_bad_members: bool
    read_wave: Callable[[Wave], DataFrame]

    def run(
        self, shards: DataFrame, options: RunOptions, all_new: bool = False
    ) -> EmbeddingOutput:
        output = self.output
        output.claim_for(self.spec)
        stale_outputs = (
            output.outdated_outputs() if options.resume and not all_new else ()
        )
        run_in_waves(
            shards,
            output.folder,
            output_shard_name("shard"),
            options,
            self._embed,
            stale_outputs,
        )
        return output

    def _embed(self, wave: Wave) -> DataFrame:
        with cached(self.read_wave(wave)) as decoded:
            runs = self.output.plan_runs(wave, self._inspect(decoded), self.spec)
            self.output.quarantine.add_new(get_bad_members(decoded))
            self.output.write(_partition_by_segment(decoded, runs), runs, self.spec)
        return wave.shards

    def _inspect(self, decoded: DataFrame) -> DataFrame:
        """Return each shard's counts, any failure reason, and whether its rows are contiguous."""
        error_message = (
            "format_string('member %d (%s): %s', member_pos, member_name, status)"
        )
        first_error = (
            f"min_by({error_message}, member_pos) FILTER (WHERE status != 'ok')"
        )
        failure = (
            "max(fault)"
            if self.skip_bad_members
            else f"coalesce(max(fault), {first_error})"
        )
        return (
            decoded.withColumn(
                "shift", monotonically_increasing_id() - col("member_pos")
            )
            .groupBy("shard")
            .agg(
                # Null for an unreadable shard, since zero samples would make it look complete.
                expr("if(count(fault) = 0, count(member_pos), NULL) AS n_samples"),
                expr("count_if(status = 'ok') AS n_documents"),
                expr("count_if(status != 'ok') AS n_bad"),
                expr(f"{failure} AS failure"),
                expr("min(shift) = max(shift) AND min(member_pos) = 0 AS in_one_piece"),
            )
        )


def _partition_by_segment(decoded: DataFrame, runs: list[dict]) -> DataFrame:
    """Return the members of the runs' shards, shuffling only non-contiguous or oversized shards."""
    spark = decoded.sparkSession
    max_shard_rows = max(
        sum(run["n_samples"] for run in runs) // estimate_task_count(spark), BLOCK_ROWS
    )
    sizes = {run["shard"]: run["n_samples"] for run in runs if run["n_samples"]}
    contiguous_shards = {run["shard"] for run in runs if run.get("in_one_piece")}
    unshuffled_shards = {
        shard for shard in contiguous_shards if sizes[shard] <= max_shard_rows
    }
    id_cols = ["doc_id"] if "doc_id" in decoded.columns else []

    def select_members(shards: set[str]) -> DataFrame:
        names = spark.range(0, 1, 1, 1).select(
            explode(array_literal(sorted(shards), "array<string>"))
        )
        members = decoded.select(
            "shard", "member_pos", "member_name", "url", "text", *id_cols
        )
        return members.join(broadcast(names.toDF("shard")), "shard", "left_semi")

    unshuffled = select_members(unshuffled_shards).selectExpr(
        "*", "0L AS segment", "member_pos AS place"
    )
    if not (shards_to_shuffle := sizes.keys() - unshuffled_shards):
        return unshuffled
    # Encoding cost scales with document count, so size tasks by row count rather than bytes.
    n_tasks = max(
        estimate_task_count(spark),
        sum(sizes[shard] for shard in shards_to_shuffle) // BLOCK_ROWS,
    )
    segmented = number_rows_by_group(
        select_members(shards_to_shuffle),
        ["shard"],
        ["member_pos"],
        "place",
        tasks=n_tasks,
        then_by=id_cols,
    )
    return unshuffled.unionByName(segmented)
