"""Prepare and embed a dump in one job, without writing intermediate shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from shardloom.encoders import EncoderSpec
from shardloom.functions.names import output_shard_name
from shardloom.operators.articles import LINE_KEY, filter_articles
from shardloom.plans.embed import EmbeddingOutput
from shardloom.plans.prepare import Dump, open_line_quarantine, assign_to_shards
from shardloom.plans.waves import DEFAULT_RUN_OPTIONS, RunOptions, Wave, run_in_waves
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import cached

_REJECT_REASON_EXPR = """
    CASE WHEN outcome = 'rejected' THEN status
         WHEN outcome = 'article' AND url IS NULL THEN 'bad_url'
         WHEN outcome = 'article' AND text IS NULL THEN 'bad_text' END
"""


def embed_dump(
    dump: Dump,
    spec: EncoderSpec,
    output_dir: Location,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> EmbeddingOutput:
    """Write one output shard per listed subfolder, logging and publishing as ``embed_corpus`` does.

    Output and record names match those from running the prepare and embed jobs separately, so an
    article that cannot be embedded still consumes its sequence number. Such articles, rejected
    lines and unreadable files are quarantined (see ``open_line_quarantine``).
    """
    output = EmbeddingOutput(dump.entries.sparkSession, output_dir)
    quarantine = open_line_quarantine(output.spark, output_dir)

    def embed_wave(wave: Wave) -> DataFrame:
        parsed_lines = dump.parse(wave).selectExpr(
            *LINE_KEY,
            "outcome",
            "url",
            "if(embeddable, text, NULL) AS text",
            f"{_REJECT_REASON_EXPR} AS reason",
            "if(embeddable, NULL, raw_line) AS raw_line",
        )
        with cached(parsed_lines):
            quarantine.add_new(parsed_lines.filter("reason IS NOT NULL"))
            articles = filter_articles(parsed_lines)
            counts = articles.groupBy("subfolder").agg(
                count("*").alias("n_samples"),
                count("text").alias("n_documents"),
                count("reason").alias("n_bad"),
                expr("string(NULL) AS failure"),
            )
            shard_stats = counts.join(
                wave.shards.select("subfolder", "shard"), "subfolder"
            )
            members = assign_to_shards(articles, wave).withColumn(
                "place", col("member_pos")
            )
            output.write(members, output.plan_runs(wave, shard_stats, spec), spec)
        return wave.shards

    manifest = dump.manifest_for(output_dir)
    output.claim_for(spec)
    stale_outputs = output.outdated_outputs() if options.resume else ()
    run_in_waves(
        manifest,
        output_dir,
        output_shard_name("shard"),
        options,
        embed_wave,
        stale_outputs,
    )
    return output
