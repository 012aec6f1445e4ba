"""Encode the shards of a wave: log each batch, and publish each shard as soon as it is complete.

The task that finishes a shard's last segment concatenates the segments and publishes the shard, so
a crash loses only in-progress shards. Shards with millions of documents are too large for one task
to copy, so they are assembled in parallel after all encoding tasks finish.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby, starmap
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit

from shardloom.encoders import EncoderSpec
from shardloom.functions import array_literal
from shardloom.operators.embedding import encode_batch, encode_in_batches
from shardloom.operators.token_batches import count_tokens, pack_by_token_budget
from shardloom.runtime.batches import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    use_small_batches,
)
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint
from shardloom.sources.embedding_shards import encode_records
from shardloom.sources.run_log import BATCHES, RUNS, EventWriter, RunLog
from shardloom.sources.segmented_files import STAGED_SEGMENT_SCHEMA, StagingArea, staged
from shardloom.sources.tar_writer import END_OF_ARCHIVE

MAX_MEMBERS_JOINED_IN_TASK = 1 << 21

# With a token budget, batches are packed from windows of roughly this many consecutive members.
_PACKING_WINDOW = 8192


class Member(NamedTuple):
    """A tar member. ``place`` is its gapless index in the shard. Non-documents have no text."""

    shard: str
    segment: int
    place: int | None
    member_pos: int | None
    member_name: str | None
    url: str | None
    text: str | None
    doc_id: int | None = None
    n_tokens: int | None = None
    batch_no: int | None = None


class _EncoderFailure(Exception):
    """The encoder failed on the same batch twice."""


def encode_shards(
    members: DataFrame,
    runs: list[dict],
    spec: EncoderSpec,
    folder: Location,
    log: RunLog,
) -> None:
    """Encode and write one shard per entry in ``runs`` (run log rows with an output_shard).

    ``members`` has the columns of a ``Member``; each segment's rows must be contiguous and sorted.
    An encoder error fails only the affected shard, and the reason is logged with its run.
    """
    spark = members.sparkSession
    members = members.select(
        [name for name in Member._fields if name in members.columns]
    )
    if empty_shards := [run["shard"] for run in runs if not run["n_samples"]]:
        names = spark.range(0, 1, 1, 1).select(
            explode(array_literal(empty_shards, "array<string>"))
        )
        placeholders = names.toDF("shard").withColumn("segment", lit(0))
        members = members.unionByName(placeholders, allowMissingColumns=True)

    with staged(folder, END_OF_ARCHIVE) as staging, closing(
        log.writer(RUNS)
    ) as run_log:
        runs_by_shard = {run["shard"]: run for run in runs}
        task = _EncodingTask(
            spec, runs_by_shard, staging, log, MAX_MEMBERS_JOINED_IN_TASK
        )
        with use_small_batches(spark):
            segments = checkpoint(
                map_batches(members, task, f"{STAGED_SEGMENT_SCHEMA}, n_members bigint")
            )
        staged_counts = dict(segments.groupBy("file").sum("n_members").collect())
        complete_runs = [
            run
            for run in runs
            if staged_counts.get(run["output_shard"]) == run["n_samples"]
        ]
        if complete_runs:
            names = spark.createDataFrame(
                [(run["output_shard"],) for run in complete_runs], "file string"
            )
            staging.assemble(segments.drop("n_members").join(broadcast(names), "file"))
        for run in complete_runs:
            run_log.write(**run, published=True)


@dataclass(frozen=True)
class _EncodingTask:
    spec: EncoderSpec
    runs: dict[str, dict]
    staging: StagingArea
    log: RunLog
    max_members_joined: int

    def __call__(self, batches: Batches) -> Batches:
        return rows_to_batches(
            self._drafts_to_join(starmap(Member, iter_rows(batches)))
        )

    def _drafts_to_join(self, members: Iterator[Member]) -> Iterator[dict]:
        run_log = self.log.writer(RUNS)
        batch_log = self.log.writer(BATCHES)
        with closing(run_log), closing(batch_log):
            for (shard, segment), rows in groupby(
                members, attrgetter("shard", "segment")
            ):
                run, sizes = self.runs[shard], []
                run_log.write(**run, device=self.spec.load().device)
                chunks = self._encode_segment(run, segment, rows, batch_log, sizes)
                try:
                    staged_segment = self.staging.write_draft(
                        run["output_shard"], segment, chunks
                    )
                except _EncoderFailure as failure:
                    run_log.write(**run | {"failure": str(failure)})
                    continue
                if sum(sizes) == run["n_samples"]:
                    self.staging.publish(
                        staged_segment["file"], staged_segment["draft"]
                    )
                    run_log.write(**run, published=True)
                elif run["n_samples"] > self.max_members_joined:
                    yield staged_segment | {"n_members": sum(sizes)}
                elif self.staging.publish_if_last(
                    staged_segment, sum(sizes), run["n_samples"]
                ):
                    run_log.write(**run, published=True)

    def _encode_segment(
        self,
        run: dict,
        segment: int,
        rows: Iterator[Member],
        batch_log: EventWriter,
        sizes: list,
    ) -> Iterator[bytes]:
        """Yield a segment's encoded records, appending each window's member count to ``sizes``.

        A window is one batch, or many when a token budget is set. In both cases an event is logged
        for every ``batch_size`` members, so progress is measured consistently.
        """
        batch_size, last_index = self.spec.batch_size, -1
        window_size = (
            batch_size * max(_PACKING_WINDOW // batch_size, 1)
            if self.spec.token_budget
            else batch_size
        )
        members = (row for row in rows if row.place is not None)
        for _, window in groupby(members, lambda member: member.place // window_size):
            window = sorted(window, key=attrgetter("place"))
            if window[0].place <= last_index:
                raise ValueError(f"the members of {run['shard']} are out of order")
            last_index = window[-1].place
            seconds_per_doc = 0.0
            if docs := [member for member in window if member.text is not None]:
                start_time = time.perf_counter()
                docs, vectors = self._encode_twice_at_most(docs)
                seconds_per_doc = (time.perf_counter() - start_time) / len(docs)
                yield from encode_records(docs, vectors)
            sizes.append(len(window))
            for batch_idx, batch in groupby(
                window, lambda member: member.place // batch_size
            ):
                n_docs = sum(member.text is not None for member in batch)
                batch_log.write(
                    run_id=run["run_id"],
                    batch_idx=batch_idx,
                    segment=segment,
                    is_last=(batch_idx + 1) * batch_size >= run["n_samples"],
                    n_rows=n_docs,
                    seconds=n_docs * seconds_per_doc or None,
                    finished_at=time.time_ns() // 1000,
                )

    def _encode_twice_at_most(
        self, docs: list[Member]
    ) -> tuple[list[Member], np.ndarray]:
        """Encode with one retry, since a device out-of-memory error may be transient."""
        for _ in range(2):
            try:
                return self._encode(docs)
            except Exception as error:
                reason = f"batch {docs[0].place // self.spec.batch_size}: {error!r}"
        raise _EncoderFailure(reason)

    def _encode(self, docs: list[Member]) -> tuple[list[Member], np.ndarray]:
        texts = [doc.text for doc in docs]
        spec = self.spec
        if not spec.token_budget:
            return docs, encode_batch(texts, spec)
        n_tokens = count_tokens(texts, spec)
        vectors, batch_numbers = encode_in_batches(
            texts, pack_by_token_budget(n_tokens, spec.token_budget), spec
        )
        # A window has no more batches than documents, so the offset batch numbers are unique per shard.
        doc_metadata = zip(
            docs, n_tokens.tolist(), (docs[0].place + batch_numbers).tolist()
        )
        return [
            doc._replace(n_tokens=n, batch_no=batch_no)
            for doc, n, batch_no in doc_metadata
        ], vectors
