"""Jobs that list, validate, decode and repack dumps and shards on disk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shardloom.operators.articles import LINE_KEY
from shardloom.operators.members import (
    MEMBER_KEY,
    get_bad_members,
    decode_members,
    get_documents,
    rebalance_members,
    compute_member_checksums,
)
from shardloom.operators.validation import check_dump_files, check_shards
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import cached, checkpoint
from shardloom.sources.tables import write_table
from shardloom.sources.tar_index import MemberIndex
from shardloom.sources.tar_reader import (
    list_shards,
    fail_on_corrupt_archives,
    scan_tar_shards,
)
from shardloom.sources.tar_writer import write_tar_segments
from shardloom.sources.text_files import (
    is_dump_file,
    list_tree,
    read_text_files,
    scan_jsonl_tree,
    split_file_path,
)

_TRIMMED_NAME_EXPR = "trim(TRAILING '/' FROM member_name)"

_log = logging.getLogger(__name__)


def list_dump_lines(
    spark: SparkSession, root: Location, report_path: Location
) -> DataFrame:
    """Return each line's location and raw_line. Non-UTF-8 files are recorded at ``report_path``."""
    scan = scan_jsonl_tree(spark, root)
    write_table(split_file_path(scan.unreadable), report_path)
    return split_file_path(scan.lines).drop("terminated")


def write_parsed_lines(parsed: DataFrame, location: Location) -> DataFrame:
    """Write each line's key, status, url and text in one pass, partitioned by status.

    Partitions other than ``status=ok`` serve as the quarantine, and their rows retain raw_line.
    """
    raw_line_expr = "if(status = 'ok', NULL, raw_line) AS raw_line"
    rows = parsed.selectExpr(*LINE_KEY, "status", "url", "text", raw_line_expr)
    return write_table(rows, location, "status")


def list_shard_members(
    spark: SparkSession, path: Location, report_path: Location
) -> DataFrame:
    """List members with size and checksum. Unreadable archives are recorded at ``report_path``."""
    scanned = checkpoint(compute_member_checksums(scan_tar_shards(spark, path)))
    write_table(
        scanned.filter("fault IS NOT NULL").select("shard", "fault"), report_path
    )
    members = scanned.filter("fault IS NULL").drop("fault")
    return members.withColumn("member_name", expr(_TRIMMED_NAME_EXPR))


def spot_check(index: MemberIndex) -> DataFrame:
    """Return all index entries, with the content of each shard's first, middle and last member."""
    sample = index.fetch("member_pos IN (0, n_members div 2, n_members - 1)")
    _log.info("read %d bytes of %d shards", sample.n_bytes, sample.n_files)
    if n_unreadable := index.unreadable().count():
        _log.warning("%d shards in %s are unreadable", n_unreadable, index.shards_dir)
    entries = index.entries().selectExpr(
        *MEMBER_KEY, f"{_TRIMMED_NAME_EXPR} AS member_name", "content_offset", "n_bytes"
    )
    contents = sample.members.select(*MEMBER_KEY, "content").hint("merge")
    return entries.join(contents, list(MEMBER_KEY), "left")


def validate_dump(spark: SparkSession, root: Location) -> DataFrame:
    """Return a validation result for every file under a dump's root; see ``check_dump_files``."""
    files = list_tree(spark, root)
    return check_dump_files(files, read_text_files(files.filter(is_dump_file()), root))


def validate_shard_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Return a validation result for every file in a shard folder; see ``check_shards``."""
    return check_shards(
        list_shards(folder, "*").to_frame(spark), scan_tar_shards(spark, folder)
    )


def quarantine_members(decoded: DataFrame, output_dir: Location) -> DataFrame:
    """Record invalid members and unreadable archives in ``output_dir/quarantine``."""
    rejected = get_bad_members(decoded)
    if "fault" in decoded.columns:
        unreadable = decoded.filter("fault IS NOT NULL").selectExpr(
            "shard", "fault AS reason"
        )
        rejected = rejected.unionByName(unreadable, allowMissingColumns=True)
    return write_table(rejected, storage.join(output_dir, "quarantine"))


def decode_shards(
    members: DataFrame, output_dir: Location, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Decode members, then write and return the ``documents`` and ``quarantine`` tables.

    With ``strict``, an invalid member or archive fails the job before any document is written.
    """
    members = fail_on_corrupt_archives(members) if strict else members
    with cached(decode_members(members, strict)) as decoded:
        quarantine = quarantine_members(decoded, output_dir)
        return (
            write_table(get_documents(decoded), storage.join(output_dir, "documents")),
            quarantine,
        )


def rebalance(
    members: DataFrame, output_dir: Location, n_shards: int | None = None
) -> DataFrame:
    """Repack the members into evenly sized shards, and return the shard and n_members of each.

    Output shards use the same naming scheme as the input, so ``output_dir`` must not already
    contain shards. An unreadable archive fails the job, since its members would be lost.
    """
    if storage.stat(output_dir) and list_shards(output_dir).shards:
        raise FileExistsError(f"{output_dir} already holds shards")
    return write_tar_segments(
        rebalance_members(fail_on_corrupt_archives(members), n_shards), output_dir
    )
