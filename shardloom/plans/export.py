"""Export output shards to the tables used for indexing, search and classification.

Documents and vectors are partitioned by shard. A state table assigns each shard a permanent number
and records which version of its output was exported. Later exports are incremental: they read only
shards that have since been re-embedded, added or failed. All others keep their files and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from shardloom.functions.names import input_shard_name
from shardloom.operators.ordering import number_rows
from shardloom.operators.skew import lookup
from shardloom.plans.embed import EmbeddingOutput
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.embedding_shards import read_embedding_shards
from shardloom.sources.partitioned_tables import overwrite_partitions, overwrite_table
from shardloom.sources.tables import get_column_names, create_file_signatures_df
from shardloom.sources.versioned_table import VersionedTable, last_write_wins

# doc_id = shard_no * IDS_PER_SHARD + the record's position within its shard.
IDS_PER_SHARD = 1 << 36

_EXPORT_STATE_SCHEMA = "shard string, shard_no bigint, version string"
_SHARD_PARTITIONED_TABLES = {
    f"{name}.parquet": get_column_names(name) for name in ("corpus_docs", "doc_vectors")
}
_LOG_TABLES = ("embed_runs", "batch_timings")


def export_tables(output: EmbeddingOutput, tables_dir: Location) -> DataFrame:
    """Update corpus_docs, doc_vectors, embed_runs and batch_timings in ``tables_dir``.

    Returns each ``shard`` whose partitions were written. A shard whose latest run failed has no
    documents, and one with no logged run defaults to the current time and full precision. Rows are
    retained for shards whose output was deleted. An interrupted export is safe to retry.
    ``tables_dir`` only accepts exports from the first output exported into it.
    """
    _claim_tables_dir(tables_dir, output)
    state_dir = storage.join(tables_dir, "exported_shards")
    state_table = VersionedTable(
        output.spark, state_dir, _EXPORT_STATE_SCHEMA, last_write_wins("shard")
    )
    runs = checkpoint(output.runs())
    signatures = storage.stamps(output.folder)
    pending, n_pending = _find_pending_shards(
        create_file_signatures_df(output.spark, signatures, "output_shard"),
        runs,
        state_table.read(),
    )
    if n_pending:
        # Commit shard numbers first, but keep the shards pending until their rows are written.
        state_table.commit(pending.withColumn("version", lit("pending")))
        valid_outputs = {
            row[0]
            for row in pending.filter("failure IS NULL")
            .select("output_shard")
            .collect()
        }
        records = read_embedding_shards(
            output.spark, output.folder, without=signatures.keys() - valid_outputs
        )
        overwrite_partitions(
            _to_export_rows(records, pending),
            tables_dir,
            _SHARD_PARTITIONED_TABLES,
            pending.select("shard"),
        )
        state_table.commit(pending)

    # Count an unreadable shard as one sample, since zero samples would make it look complete.
    for name, df in zip(
        _LOG_TABLES, (runs.fillna({"n_samples": 1}), output.batch_timings())
    ):
        overwrite_table(
            df.select(get_column_names(name)), tables_dir, f"{name}.parquet"
        )
    return pending.select("shard")


def _claim_tables_dir(tables_dir: Location, output: EmbeddingOutput) -> None:
    marker_path = storage.join(tables_dir, "source.json")
    source = storage.qualify(output.folder)
    if storage.stat(marker_path) is None:
        tables = [
            *_SHARD_PARTITIONED_TABLES,
            *(f"{name}.parquet" for name in _LOG_TABLES),
        ]
        if any(storage.stat(storage.join(tables_dir, table)) for table in tables):
            raise FileExistsError(f"{tables_dir} holds tables of another origin")
        storage.write_json(marker_path, source)
    if not storage.is_same_location(
        registered_source := storage.read_json(marker_path), source
    ):
        raise ValueError(f"{tables_dir} holds the export of {registered_source}")
    for table in _SHARD_PARTITIONED_TABLES:
        storage.create_directory(storage.join(tables_dir, table))


def _find_pending_shards(
    outputs: DataFrame, runs: DataFrame, export_state: DataFrame
) -> tuple[DataFrame, int]:
    """Return shards whose current version is not yet exported (with shard_no), and their count."""
    latest_runs = runs.groupBy("shard").agg(
        expr("max_by(failure, started_at) AS failure"),
        expr("max(struct(started_at, half_precision)) FILTER (WHERE published) AS run"),
    )
    version = "if(failure IS NULL, concat_ws(' ', stamp, unix_micros(run.started_at)), 'failed')"
    changed = (
        outputs.withColumn("shard", input_shard_name("output_shard"))
        .join(latest_runs, "shard", "left")
        .withColumn("version", expr(version))
        .join(export_state.withColumnRenamed("version", "exported"), "shard", "left")
        .filter("NOT version <=> exported")
    )
    pending, n_pending = number_rows(changed, [isnotnull("shard_no"), "shard"], "turn")
    return (
        pending.withColumn(
            "shard_no", coalesce("shard_no", col("turn") + export_state.count())
        ),
        n_pending,
    )


def _to_export_rows(records: DataFrame, pending: DataFrame) -> DataFrame:
    doc_id = col("shard_no") * IDS_PER_SHARD + col("record_pos")
    return lookup(
        records, pending.select("shard", "shard_no", "run"), ["shard"]
    ).withColumns(
        {
            "doc_id": doc_id,
            "vector_id": doc_id,
            "text": col("document"),
            "half_precision": expr("coalesce(run.half_precision, false)"),
            "embedded_at": expr("coalesce(run.started_at, now())"),
        }
    )
