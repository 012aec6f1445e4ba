"""Salted joins for skewed keys, and lookup joins onto DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shardloom.operators.skew import get_broadcast_budget, fits_broadcast, lookup
from shardloom.runtime.workspace import materialize

_NUM_SALTS = 1024
# Each Bloom filter row holds one 64-bit word, and each key sets a few bits in a single word.
_BYTES_PER_WORD = 32
_BITS_PER_KEY = 3


def _add_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(_NUM_SALTS)))


def _aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        _add_salt(rows)
        .groupBy(*key)
        .agg(collect_set("_salt").alias("_salt"), *aggregates)
    )


def _join_on_salted_key(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on key and salt, replicating each key only to the salts it uses to keep rare keys cheap."""
    replicated = per_key.withColumn("_salt", explode("_salt"))
    return (
        _add_salt(rows)
        .join(replicated.hint("merge"), [*key, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Groups are filtered by ``having``. ``rows`` is scanned twice, and keys must not be null.
    """
    return _join_on_salted_key(
        rows, _aggregate_by_key(rows, key, *aggregates).filter(having), key, "inner"
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join to a table with unique keys. ``rows`` is scanned twice."""
    return _join_on_salted_key(
        rows,
        _aggregate_by_key(rows, key).join(table.hint("merge"), list(key)),
        key,
        how,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sift(docs: DataFrame, key: Column, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches on the table's ``key``.

    Documents are not shuffled. The table's keys are broadcast as a Bloom filter with one row per
    non-zero word, capped at the broadcast budget. More keys only raise the false positive rate.
    """
    n_words = max(get_broadcast_budget(docs.sparkSession) // _BYTES_PER_WORD, 1)
    hash_col, word_col, bits_col = (
        unique_column_name(docs, name) for name in ("hashed", "word", "bits")
    )
    mask = " | ".join(
        f"shiftleft(1L, hash({hash_col}, {n}))" for n in range(_BITS_PER_KEY)
    )

    def with_word_index(rows: DataFrame, value: Column) -> DataFrame:
        rows = rows.withColumn(hash_col, xxhash64(value))
        return rows.withColumn(word_col, pmod(hash_col, lit(n_words)))

    keys_by_word = with_word_index(table.select("key"), col("key")).groupBy(word_col)
    bloom = materialize(keys_by_word.agg(expr(f"bit_or({mask}) AS {bits_col}")))
    probed = with_word_index(docs, key).join(broadcast(bloom), word_col, "left")
    might_match = expr(f"(({mask}) & ~coalesce({bits_col}, 0L)) = 0")
    return tuple(
        probed.filter(cond).drop(hash_col, word_col, bits_col)
        for cond in (might_match, ~might_match)
    )


def with_lookup_column(
    docs: DataFrame, name: str, key: Column, table: DataFrame
) -> DataFrame:
    """Set column ``name`` to a materialized table's ``value`` for ``key``, or null if unmatched.

    Documents may have arbitrary other columns. A table measured to be small is broadcast.
    Otherwise the documents are scanned twice, and only possible matches are shuffled.
    """
    key_col = unique_column_name(docs, f"key_of_{name}")
    entries = table.select(col("key").alias(key_col), col("value").alias(name))
    keyed = docs.withColumn(key_col, key).drop(name)
    if fits_broadcast(entries):
        return keyed.join(broadcast(entries), key_col, "left").drop(key_col)
    candidates, unmatched = sift(keyed, col(key_col), table)
    null_value = lit(None).cast(entries.schema[name].dataType)
    joined = lookup(candidates, entries, [key_col], "left", store_rows=True).drop(
        key_col
    )
    return joined.union(unmatched.drop(key_col).withColumn(name, null_value))
