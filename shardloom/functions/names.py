"""Naming conventions and sort order for shards, tar members and output records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    like,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    struct,
    transform,
)

from shardloom.functions import ColumnOrName

# Downstream consumers of the shards depend on this naming scheme.
SHARD_FORMAT = "data-%06d-%06d.tar"
SHARD_GLOB = "data*.tar"
MEMBER_FORMAT = "%s_%d.txt"
EMBEDDINGS_SUFFIX = "_embeddings"
RECORD_SUFFIX = ".pth"


def shard_name(shard_number: ColumnOrName, n_shards: ColumnOrName) -> Column:
    return format_string(SHARD_FORMAT, shard_number, n_shards)


def is_shard_name(name: ColumnOrName) -> Column:
    return like(name, lit(SHARD_GLOB.replace("*", "%")))


def member_name(subfolder: ColumnOrName, article_id: ColumnOrName) -> Column:
    return format_string(MEMBER_FORMAT, subfolder, article_id)


def output_shard_name(shard: ColumnOrName) -> Column:
    return replace(shard, lit(".tar"), lit(f"{EMBEDDINGS_SUFFIX}.tar"))


def input_shard_name(output_shard: ColumnOrName) -> Column:
    """Return the input shard name for an output shard (the inverse of ``output_shard_name``)."""
    return replace(output_shard, lit(f"{EMBEDDINGS_SUFFIX}.tar"), lit(".tar"))


def record_name(member: ColumnOrName) -> Column:
    return concat(member, lit(RECORD_SUFFIX))


def natural_sort_key(name: ColumnOrName) -> Column:
    """Return a natural sort key, so that ``vol2`` sorts before ``vol10``.

    Digit sequences are compared by length (ignoring leading zeros) and then lexicographically,
    which gives numeric order for numbers of any size. Other text is compared by code point.
    """

    def build_segment_key(segment: Column) -> Column:
        digits = regexp_substr(segment, lit(r"[1-9]\d*|0\z"))
        return struct(
            regexp_extract(segment, r"\D*", 0).alias("text"),
            length(digits).alias("n_digits"),
            digits.alias("digits"),
        )

    return transform(regexp_extract_all(name, lit(r"\D*\d*"), 0), build_segment_key)
