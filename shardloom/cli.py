"""Run a job from the command line: ``python -m shardloom --mode MODE --input PATH ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardloom.encoders.spec import DEFAULT_BATCH_SIZE, DEFAULT_MODEL, EncoderSpec
from shardloom.operators.search.list_upkeep import rebalance_lists
from shardloom.operators.search.vector_index import VectorIndex
from shardloom.plans.classify import train_naive_bayes_model
from shardloom.plans.embed import EmbeddingOutput, embed_corpus
from shardloom.plans.embed_dump import embed_dump
from shardloom.plans.export import export_tables
from shardloom.plans.finetune import TrainingSchedule, finetune_encoder
from shardloom.plans.prepare import Dump, prepare_corpus
from shardloom.plans.shards import rebalance, validate_dump, validate_shard_folder
from shardloom.plans.tfidf import compute_tfidf, write_similar_documents
from shardloom.plans.vector_store import refresh_index, train_index
from shardloom.plans.waves import DEFAULT_RUN_OPTIONS, RunOptions
from shardloom.runtime import storage
from shardloom.sources.tables import VECTOR_DIMENSION, read_table, write_table
from shardloom.sources.tar_index import MemberIndex
from shardloom.sources.tar_reader import resolve_input_shards, read_archives


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        args.resume, args.shards_per_wave, args.time_limit, args.bytes_per_core
    )


def _members(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_archives(spark, resolve_input_shards(args.input))


def _table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(storage.qualify(location))


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack a dump of JSON Lines directories into tar shards."""
    summary_df = prepare_corpus(
        spark, args.input, args.output, _build_run_options(args)
    )
    sum_exprs = [
        f"sum({name}) AS {name}" for name in summary_df.columns if name.startswith("n_")
    ]
    summary_df.selectExpr("count(*) AS n_shards", *sum_exprs).show()


def _run_embedding(spark: SparkSession, args: argparse.Namespace) -> int:
    """Embed a shard directory or a single shard; exit with 1 if any shard failed."""
    output = embed_corpus(
        spark,
        args.input,
        args.spec,
        args.output,
        _build_run_options(args),
        args.skip_bad_members,
    )
    return _report_failures(output)


def _run_embed_dump(spark: SparkSession, args: argparse.Namespace) -> int:
    """Prepare and embed a dump in one job; exit with 1 if any shard failed."""
    dump = Dump.on_disk(spark, args.input)
    return _report_failures(
        embed_dump(dump, args.spec, args.output, _build_run_options(args))
    )


def _report_failures(output: EmbeddingOutput) -> int:
    failed_df = output.failed_shards()
    if failed_df.isEmpty():
        return 0
    failed_df.show(truncate=False)
    return 1


def _run_tfidf(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write TF-IDF weights for the documents in the input shards."""
    compute_tfidf(_members(spark, args), args.output)


def _run_train_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a vector index from a Parquet table with the doc_vectors schema."""
    train_index(_table(spark, args.input), args.output, args.dimension, args.lists)


def _run_refresh_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the index in --output with a doc_vectors table, without retraining."""
    refresh_index(
        VectorIndex.load(spark, args.output), _table(spark, args.input), args.dimension
    )


def _run_rebalance_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split and merge an index's inverted lists until all are within --list_sizes."""
    index, removed_lists, created_lists, obsolete_dirs = rebalance_lists(
        VectorIndex.load(spark, args.input), *args.list_sizes
    )
    print(
        f"{len(removed_lists)} lists dissolved, {len(created_lists)} created; {index.probing}"
    )
    for directory in obsolete_dirs:
        print(f"no longer read: {directory}")


def _run_similar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Link documents in a corpus_docs table whose cosine similarity is at least --threshold."""
    write_similar_documents(_table(spark, args.input), args.output, args.threshold)


def _run_train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a topic classifier on a corpus_docs Parquet table and its --labels."""
    train_naive_bayes_model(
        _table(spark, args.input), _table(spark, args.labels), args.output
    )


def _run_finetune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume fine-tuning an ONNX encoder on relevance judgments in a table directory."""
    table_names = "query_judgments", "search_queries", "corpus_docs"
    tables = [read_table(spark, args.input, name) for name in table_names]
    schedule = TrainingSchedule(
        args.steps_per_epoch, rate=args.rate, temperature=args.temperature
    )
    finetune_encoder(
        *tables, args.spec, args.output, args.model_name, args.epochs, schedule
    )
    print(
        storage.read_json(storage.join(args.output, f"{args.model_name}_held_out.json"))
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a directory of output shards to tables, or update an existing export."""
    export_tables(EmbeddingOutput(spark, args.input), args.output)


def _run_padding(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the padding saved by --token_budget for a directory of output shards."""
    EmbeddingOutput(spark, args.input).report_padding().groupBy().sum().show()


def _run_index_members(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or update the index of tar member locations for a shard directory."""
    MemberIndex.build(spark, args.input, args.output).unreadable().show(truncate=False)


def _run_validate_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each file in a dump and write the results."""
    write_table(validate_dump(spark, args.input), args.output).groupBy(
        "status"
    ).count().show()


def _run_validate_shards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each file in a shard directory and write the results."""
    validation_df = validate_shard_folder(spark, args.input)
    write_table(validation_df, args.output).groupBy("status").count().show()


def _run_rebalance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repack the input into the same number of evenly sized shards."""
    rebalance(_members(spark, args), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined --query on a table directory and write the result."""
    accepts_dimension = "dimension" in inspect.signature(args.query).parameters
    options = {"dimension": args.dimension} if accepts_dimension else {}
    write_table(args.query(spark, args.input, **options), args.output).show()


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        query = pkgutil.resolve_name(f"shardloom.queries.{name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not callable(query):
        raise argparse.ArgumentTypeError(f"unknown query {name!r}")
    return query


MODES = {
    "prepare": _run_prepare,
    "embedding": _run_embedding,
    "embed_dump": _run_embed_dump,
    "tfidf": _run_tfidf,
    "train_index": _run_train_index,
    "refresh_index": _run_refresh_index,
    "rebalance_index": _run_rebalance_index,
    "similar": _run_similar,
    "train_model": _run_train_model,
    "finetune": _run_finetune,
    "export": _run_export,
    "padding": _run_padding,
    "index_members": _run_index_members,
    "validate_dump": _run_validate_dump,
    "validate_shards": _run_validate_shards,
    "rebalance": _run_rebalance,
    "query": _run_query,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the mode, model and options before starting a SparkSession."""
    parser = argparse.ArgumentParser(
        prog="shardloom",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="modes:\n"
        + "\n".join(f"  {mode:16} {run.__doc__}" for mode, run in MODES.items()),
    )
    parser.add_argument("--mode", required=True, choices=MODES, metavar="MODE")
    parser.add_argument(
        "--input", "--tar_file", required=True, help="a folder, a tar or a table"
    )
    parser.add_argument(
        "--output", "--output_dir", help="embedding defaults to INPUT_embeddings"
    )
    parser.add_argument("--query", type=_find_query, help="such as search.exact_search")
    parser.add_argument(
        "--dimension",
        type=int,
        default=VECTOR_DIMENSION,
        help="for the indexes and query",
    )

    run_group = parser.add_argument_group("prepare, embedding and embed_dump")
    run_group.add_argument(
        "--resume", action="store_true", help="skip shards that have an output"
    )
    run_group.add_argument(
        "--shards_per_wave", type=int, default=DEFAULT_RUN_OPTIONS.shards_per_wave
    )
    run_group.add_argument(
        "--bytes_per_core",
        type=int,
        default=DEFAULT_RUN_OPTIONS.bytes_per_core,
        help="input of a wave",
    )
    run_group.add_argument(
        "--time_limit",
        type=float,
        default=math.inf,
        help="seconds after which no new wave starts",
    )

    encoder_group = parser.add_argument_group("embedding, embed_dump and finetune")
    encoder_group.add_argument("--model_name", default=DEFAULT_MODEL)
    encoder_group.add_argument(
        "--model_dir", help="a folder that holds a folder per model"
    )
    encoder_group.add_argument("--batch_size", type=int, default=DEFAULT_BATCH_SIZE)
    encoder_group.add_argument(
        "--token_budget", type=int, help="the most tokens of a padded batch"
    )
    encoder_group.add_argument(
        "--float16", action="store_true", help="use half precision"
    )
    encoder_group.add_argument(
        "--skip_bad_members", action="store_true", help="rather than their shards"
    )

    training_group = parser.add_argument_group("indexes and models")
    training_group.add_argument(
        "--lists", type=int, help="the root of the number of vectors by default"
    )
    training_group.add_argument(
        "--list_sizes", type=int, nargs=2, metavar=("MIN", "MAX")
    )
    training_group.add_argument(
        "--threshold", type=float, default=0.6, help="the least cosine of a link"
    )
    training_group.add_argument(
        "--labels", help="a Parquet table with doc_id and topic"
    )

    finetune_group = parser.add_argument_group("finetune")
    finetune_group.add_argument("--epochs", type=int, default=2)
    finetune_group.add_argument(
        "--steps_per_epoch", type=int, default=TrainingSchedule.steps_per_epoch
    )
    finetune_group.add_argument("--rate", type=float, default=TrainingSchedule.rate)
    finetune_group.add_argument(
        "--temperature", type=float, default=TrainingSchedule.temperature
    )

    args = parser.parse_args(argv)
    if (
        args.mode not in ("embedding", "padding", "rebalance_index")
        and args.output is None
    ):
        parser.error(f"mode {args.mode} needs --output")
    if args.mode == "train_model" and args.labels is None:
        parser.error("mode train_model needs --labels")
    if args.mode == "rebalance_index" and args.list_sizes is None:
        parser.error("mode rebalance_index needs --list_sizes")
    if args.mode == "query" and args.query is None:
        parser.error("mode query needs --query")
    if args.mode in ("embedding", "embed_dump", "finetune"):
        try:
            args.spec = EncoderSpec(
                args.model_name,
                args.batch_size,
                args.float16,
                args.model_dir,
                args.token_budget,
            )
        except (ValueError, ImportError) as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shardloom").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"shardloom {args.mode}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return MODES[args.mode](spark, args) or 0
