"""Prepare a corpus: pack the articles of a JSON-lines dump into one tar shard per subfolder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, substring_index

from shardloom.operators.articles import (
    LINE_KEY,
    filter_articles,
    build_manifest,
    count_outcomes,
    number_articles,
    parse_lines,
    get_rejected_lines,
)
from shardloom.plans.waves import (
    DEFAULT_RUN_OPTIONS,
    RunOptions,
    Wave,
    get_reports_dir,
    run_in_waves,
)
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import cached, checkpoint
from shardloom.sources.tar_writer import write_tar_segments
from shardloom.sources.text_files import (
    list_files,
    list_root,
    read_text_files,
    split_file_path,
)
from shardloom.sources.versioned_table import VersionedTable

_QUARANTINE_SCHEMA = (
    "subfolder string, file_name string, line_no bigint, reason string, raw_line string"
)
# Used to size waves for table-backed dumps, where measuring the lines would require a full scan.
_ESTIMATED_LINE_BYTES = 4096


@dataclass(frozen=True)
class Dump:
    """A dump's root entries and a reader for the subfolders in a wave.

    ``read`` returns their lines, plus a row with a null line_no for each non-UTF-8 file.
    ``sizes`` holds the n_bytes of each subfolder's files or lines.
    """

    entries: DataFrame
    sizes: DataFrame
    read: Callable[[Wave], DataFrame]
    root: Location | None = None

    @classmethod
    def on_disk(cls, spark: SparkSession, root: Location) -> Dump:
        """Create a dump from the files at ``root/SUBFOLDER/FILE``, listing them once, eagerly."""

        def read_wave(wave: Wave) -> DataFrame:
            wave_files = wave.part_of(files, "subfolder").drop("subfolder")
            return split_file_path(read_text_files(wave_files, root).rows)

        entries = list_root(spark, root)
        subfolders = entries.filter("is_dir").selectExpr("entry_name AS subfolder")
        subfolder = substring_index("file_path", "/", 1)
        files = checkpoint(
            list_files(subfolders, root).withColumn("subfolder", subfolder)
        )
        return cls(entries, files, read_wave, root)

    @classmethod
    def in_tables(cls, entries: DataFrame, lines: DataFrame) -> Dump:
        """Create a dump from a table with one row per line, ignoring unlisted subfolders."""

        def read_wave(wave: Wave) -> DataFrame:
            return wave.part_of(lines, "subfolder").withColumn("terminated", lit(True))

        return cls(
            entries, lines.withColumn("n_bytes", lit(_ESTIMATED_LINE_BYTES)), read_wave
        )

    def parse(self, wave: Wave) -> DataFrame:
        """Parse the lines in a wave. Unreadable files are rejected with status ``invalid_utf8``."""
        status = expr("if(line_no IS NULL, 'invalid_utf8', status)")
        return parse_lines(self.read(wave)).withColumn("status", status)

    def manifest_for(self, output_dir: Location) -> DataFrame:
        """Validate ``output_dir`` and return the shard and n_bytes of each subfolder."""
        paths = output_dir, storage.parent(output_dir)
        if self.root is not None and any(
            storage.is_same_location(self.root, p) for p in paths
        ):
            raise ValueError(
                "an output folder in the dump's root would change the shard numbers"
            )
        sizes = self.sizes.groupBy("subfolder").agg(F.sum("n_bytes").alias("n_bytes"))
        return (
            build_manifest(self.entries)
            .join(sizes, "subfolder", "left")
            .fillna(0, "n_bytes")
        )


def open_line_quarantine(spark: SparkSession, output_dir: Location) -> VersionedTable:
    """Open the table of rejected lines for ``output_dir``. Rejected files have a null line_no."""
    folder = storage.join(get_reports_dir(output_dir), "quarantine")
    return VersionedTable(spark, folder, _QUARANTINE_SCHEMA)


def prepare_corpus(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Run ``pack_dump`` on the dump in ``input_dir``."""
    return pack_dump(Dump.on_disk(spark, input_dir), output_dir, options)


def pack_dump(
    dump: Dump, output_dir: Location, options: RunOptions = DEFAULT_RUN_OPTIONS
) -> DataFrame:
    """Write a numbered shard for every subfolder, including empty ones.

    Each tar member contains its article's raw line, followed by an LF if the line was terminated.
    Rejected lines and unreadable files are quarantined; see ``open_line_quarantine``. Returns line
    counts for each shard written by this run: shard, subfolder, n_lines, n_rejected, n_empty and
    n_articles.
    """
    quarantine = open_line_quarantine(dump.entries.sparkSession, output_dir)
    content = expr(r"CAST(concat(raw_line, if(terminated, '\n', '')) AS binary)")

    def pack_wave(wave: Wave) -> DataFrame:
        columns = [*LINE_KEY, "raw_line", "terminated", "status", "outcome"]
        with cached(dump.parse(wave).select(columns)) as parsed:
            quarantine.add_new(get_rejected_lines(parsed))
            members = assign_to_shards(filter_articles(parsed), wave).withColumn(
                "content", content
            )
            written_shards = write_tar_segments(members, output_dir, wave.shards)
            counts = checkpoint(
                count_outcomes(parsed.filter("line_no IS NOT NULL"), "subfolder")
            )
        return (
            wave.shards.select("subfolder", "shard")
            .join(counts.drop("n_articles"), "subfolder", "left")
            .join(written_shards.withColumnRenamed("n_members", "n_articles"), "shard")
            .fillna(0)
        )

    return run_in_waves(
        dump.manifest_for(output_dir), output_dir, col("shard"), options, pack_wave
    )


def assign_to_shards(articles: DataFrame, wave: Wave) -> DataFrame:
    """Add each article's shard, member_pos and member_name. Output rows are grouped by segment."""
    numbered = number_articles(articles).withColumnRenamed("article_id", "member_pos")
    return numbered.join(
        broadcast(wave.shards.select("subfolder", "shard")), "subfolder"
    )
