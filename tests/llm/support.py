"""Shared test data and helpers for the operator tests. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shardloom.llm.corpus import SCHEMAS
from tests.support.compare import get_physical_plan

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row rest key stop identity learned spans removed ids stats kept rule epoch shard slot draw "
    "piece fingerprint root rank count n _n _salt value leaf node cell ppm key_of_stop "
    "hashed word bits slots sketch group term part item found score counts fate"
).split()


def generate_text(n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.15) for word in words) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ÉCOLE école\u00a0x\u2003y 😀 \x00 日本語。次の文。\x1c▁"),
        (6, generate_text(80, 1)),
        (7, generate_text(80, 1)),
        (8, generate_text(90, 2)),
        (8, generate_text(90, 2)),
        (8, generate_text(70, 3)),
        (None, generate_text(80, 1)),
        (None, generate_text(60, 4)),
        (None, None),
        (-9, "a b c " * 400),
        (2**62, generate_text(100_000, 5)),
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def assert_columns_preserved(row, *overwritten: str) -> None:
    assert len(set(row.__fields__)) == len(row)
    assert all(
        row[name] == "mine"
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in overwritten
    )


def read_sample_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def fetch_sql_rows(query: str, tables_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        return sorted(connection.sql(query).fetchall())


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    components = {}
    for left, right in edges:
        if right not in components.setdefault(left, {left}):
            merged = components[left] | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
