"""Small synthetic test inputs, many of them intentionally malformed."""

from __future__ import annotations

import gzip
import io
import json
import math
import tarfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardloom.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

EDGE_CASE_LINES = [
    '{"id":"1","url":"https://a.example/1","text":"Größe été"}',
    r'{"url":"https:\/\/a.example\/2","t\u0065xt":"Gr\u00f6\u00dfe \ud83c\udf0d\n\u0000x"}',
    ' \t{"url":"u","text":"padded\u2028and\x85odd\x7f"} \t',
    *(
        f'{{"url":"u","text":{value}}}'
        for value in ('""', "null", "false", "[ ]", "{}")
    ),
    *(
        f'{{"url":"u","text":{value}}}'
        for value in ("0", "-0", "0.000", "-0e0", "0E+5", "1e-400")
    ),
    *(
        f'{{"url":"u","text":{value}}}'
        for value in ('" "', '"0"', '"false"', '"[]"', '"null"')
    ),
    *(
        f'{{"url":"u","text":{value}}}'
        for value in ("true", "7", "0.001", "1e-9", "1" + "0" * 45)
    ),
    *(f'{{"url":"u","text":{value}}}' for value in ("[0]", "[[]]", '{"a":1,"a":null}')),
    '{"url":"u","text":"","text":"last wins"}',
    '{"url":"u","text":"first loses","text":null}',
    '{"url":"u","Text":"other key","meta":{"text":"nested"}}',
    '{"text":"no url"}',
    '{"url":404,"text":"url of another type"}',
    '{"url":"","text":"NaN, Infinity,] and ,} in a string","":1,"a.b":[1,{"c":2.5}]}',
    "{}",
    *("null", "42", '"text"', "true", '[{"text":"a"}]', "[]"),
    *(
        "",
        " ",
        "{",
        '{"text":"a"',
        '{"text":"a",}',
        '{"text":["a",]}',
        "{'text':'a'}",
        "{text:1}",
    ),
    *(
        '{"text":"a"} x',
        '{"text":"a"}{"text":"b"}',
        '{"text":"a"},1',
        '{"text":"a"},0] x',
        "1,2",
    ),
    *(
        '{"text":"a","x":NaN}',
        '{"text":-Infinity}',
        '{"text":01}',
        '{"text":1.}',
        '{"text":+1}',
    ),
    *(
        '{"text":"a\tb"}',
        r'{"text":"a\qb"}',
        '\ufeff{"text":"a"}',
        '\x0c{"text":"a"}',
        "/**/{}",
    ),
]

_WORDS = "spark Data INDEX shard vector été Größe книга カセ 42 x_y e\u0301a zebra ka lo mi".split()
_FOLDERS = [
    "AA",
    "aa",
    "vol2",
    "vol02",
    "vol10",
    "vol 7",
    "9x",
    "_x",
    ".y",
    "été%20=a",
    "n" * 120,
]


def document(text: str, url: str = "https://a.example/") -> bytes:
    return json.dumps({"url": url, "text": text}).encode()


def make_tar_bytes(
    members: Iterable[tuple[str, bytes | None]], tar_format: int = tarfile.PAX_FORMAT
) -> bytes:
    """Build a tar archive from (name, content) pairs; None content creates a directory entry."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members:
            header = tarfile.TarInfo(name)
            header.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            header.size = len(content or b"")
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def write_tree(root: Path, files: Mapping[str, bytes | None]) -> Path:
    """Write files at paths relative to ``root``; None content creates a directory."""
    for name, content in files.items():
        path = root / name
        (path if content is None else path.parent).mkdir(parents=True, exist_ok=True)
        if content is not None:
            path.write_bytes(content)
    return root


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to one Parquet file using the table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small edge-case dataset for every table.

    Covers ties, gaps, negative IDs and unusual names. About a third of the documents are duplicates.
    """
    rng = np.random.default_rng(7)

    def generate_text() -> str:
        return " ".join(rng.choice(_WORDS, rng.integers(1, 12)))

    texts = [
        None,
        "",
        " – ...\n",
        "unique words only",
        " ".join(f"w{n % 600}" for n in range(900)),
    ]
    texts += ["ka lo stock text" if n % 3 == 0 else generate_text() for n in range(295)]
    return {
        **_make_dump_tables(),
        **_make_shard_tables([text for text in texts[:40] if text is not None]),
        **_make_corpus_tables(texts, rng),
        **_make_search_tables(
            [None, "", "?", "unheard", "KA LO", *(generate_text() for _ in range(7))],
            rng,
        ),
        **_make_run_tables(rng),
    }


def _make_dump_tables() -> dict[str, list[tuple]]:
    entries = [
        (name, True)
        for name in [*_FOLDERS, "empty", "v" + "9" * 30, "v1" + "0" * 30, "v"]
    ]
    lines = [
        (folder, file_name, 9000 * line_index, line, NOON)
        for folder_index, folder in enumerate([*_FOLDERS, "unlisted", "notes.txt"])
        for file_name in ("chunk9", "chunk10", "_hidden")
        for line_index, line in enumerate(EDGE_CASE_LINES[:: folder_index + 1])
    ]
    line = document("one line")
    files = {
        "AA/all": "\n".join(EDGE_CASE_LINES).encode(),
        "AA/.endings": line
        + b"\r\n"
        + line
        + b"\r"
        + line
        + b"\n\r\r\n"
        + line
        + b"\r",
        "AA/_marked": b"\xef\xbb\xbf" + line + b"\n" + line + b"\n",
        "AA/deep/file": line,
        "vol 2/invalid": line + b"\n\xff\n",
        "vol 2/surrogate": b"\xed\xa0\x80",
        "vol10/blank": b"\n",
        "vol10/empty": b"",
        "vol10/null": None,
        "vol10/a%20b=[c].gz": line,
        "notes.txt": line,
    }
    return {
        "dump_entries": [*entries, ("notes.txt", False), ("vol3", False)],
        "dump_lines": lines,
        "dump_files": [(path, False, content, NOON) for path, content in files.items()]
        + [(path, True, None, NOON) for path in ("AA", "AB", "AA/deep")],
    }


def _make_shard_tables(texts: list[str]) -> dict[str, list[tuple]]:
    valid_members = [(f"m{i % 30}.txt", document(text)) for i, text in enumerate(texts)]
    valid_members += [
        ("sub", None),
        ("é" * 90, b'{\r\n "url": "u",\n "text": "on many lines"\n}\n'),
    ]
    edge_case_members = [
        (f"b{i}", line.encode()) for i, line in enumerate(EDGE_CASE_LINES)
    ]
    edge_case_members += [("latin", b'{"url":"u","text":"\xe9"}')]
    archives = {
        "data-pax.tar": make_tar_bytes(valid_members),
        "data-gnu.tar.old.tar": make_tar_bytes(valid_members[-5:], tarfile.GNU_FORMAT),
        "data zippé:%20[1].tar": gzip.compress(make_tar_bytes(valid_members[:3])),
        "data-bad.tar": make_tar_bytes(valid_members[:2] + edge_case_members),
        "data-folders.tar": make_tar_bytes([("sub", None)]),
        "data-cut.tar": make_tar_bytes(valid_members)[:1560],
        "data-junk.tar": b"no archive" * 200,
        "data-zero.tar": b"",
        "data.tar": make_tar_bytes([]),
        **dict.fromkeys(
            ["Data-1.tar", "data-1.tar.tmp", "other.tar"],
            make_tar_bytes(valid_members[:1]),
        ),
    }
    shards = {
        "data-1.tar": valid_members + edge_case_members,
        "a.tar.tar": valid_members[:9],
        "007": valid_members[5:8],
        "_é=: d": edge_case_members[:9],
    }
    members = [
        (shard, 300 * member_index, name, content is not None, content)
        for shard, contents in shards.items()
        for member_index, (name, content) in enumerate(contents)
    ]
    members += [("x.tar", 0, "sub", False, None), ("y.tar", 0, "null", True, None)]
    return {
        "shard_archives": [(name, content, NOON) for name, content in archives.items()],
        "shard_members": members,
    }


def _make_invalid_vectors() -> list[list | None]:
    suffixes = [[None], [math.nan], [math.inf], [-math.inf], [], [1.0, 1.0]]
    return [None, [], *([1.0] * 63 + suffix for suffix in suffixes)]


def _make_corpus_tables(
    texts: list[str | None], rng: np.random.Generator
) -> dict[str, list[tuple]]:
    urls = [
        None,
        "no scheme",
        "x:///",
        "http://A.example:80/",
        "https://a.example/1",
        "u",
    ]
    urls += ["ftp://b.example?q=://c", "https://b.example#f", "https://a.example.org/"]
    doc_ids = [7 * i - 100 for i in range(len(texts))]
    docs = [
        (
            doc_id,
            ["data-1.tar", "a.tar.tar", "007"][n % 7 // 3],
            50 * n,
            "m",
            urls[n % 9],
            text,
        )
        for n, (doc_id, text) in enumerate(zip(doc_ids, texts))
    ]
    embeddings = rng.standard_normal((len(doc_ids), 64)).astype(np.float32)
    embeddings[::3], embeddings[4], embeddings[5, :2] = embeddings[0], 0, (70000, 1e-7)
    candidates = [
        (doc_id, embedding, 0)
        for doc_id, embedding in zip([*doc_ids[:-4], 99999], embeddings.tolist())
    ]
    candidates += [
        (doc_ids[n], embeddings[n + 20].tolist(), n - 11) for n in (10, 11, 12)
    ]
    candidates += [
        (doc_id, v, 9)
        for v in _make_invalid_vectors()
        for doc_id in (doc_ids[1], doc_ids[-1], 88888)
    ]
    vectors = [
        (i - 3, doc_id, vector, i % 4 == 0, NOON + timedelta(days=day_offset))
        for i, (doc_id, vector, day_offset) in enumerate(candidates)
    ]
    topic_names = ["b", "a", "é", None, "", "B"]
    topics = [(doc_id, topic_names[n % 11 % 6]) for n, doc_id in enumerate(doc_ids[9:])]
    return {
        "corpus_docs": docs,
        "doc_vectors": vectors + vectors[:20],
        "doc_topics": [
            *topics,
            *topics[:9],
            (doc_ids[0], "only held out"),
            (77777, "gone"),
        ],
    }


def _make_search_tables(
    texts: list[str | None], rng: np.random.Generator
) -> dict[str, list[tuple]]:
    vectors = [
        [0.0] * 64,
        *rng.standard_normal((11, 64)).tolist(),
        *_make_invalid_vectors(),
    ]
    sites = ["a.example", "B.EXAMPLE", None, "", "nowhere"]
    queries = [
        (n - 5, texts[n % 12], sites[n % 5], vector) for n, vector in enumerate(vectors)
    ]
    judgments = [
        (int(rng.integers(-6, 9)), 7 * int(rng.integers(60)) - 100, grade)
        for grade in [None, -1, 0, 1, 2, 5] * 60
    ]
    return {"search_queries": queries, "query_judgments": [*judgments, (0, 77777, 2)]}


def _make_run_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    sizes = [
        (205, 10),
        (10**7, 10),
        (10**5, 7),
        (0, 8),
        (-5, 8),
        (50, 0),
        (50, -3),
        (9, 1),
        (7, 2),
    ]
    runs = [
        (
            n,
            f"s{n % 7}",
            n_samples,
            batch_size,
            n % 2 == 0,
            ["cuda", None, "unknown"][n % 3],
            NOON,
        )
        for n, (n_samples, batch_size) in enumerate(sizes)
    ]
    invalid_durations = [None, 0.0, -1.0, math.nan, math.inf]
    timings = [
        (
            run_id,
            index,
            None if index % 9 == 0 else 10,
            (
                invalid_durations[index % 5]
                if index % 4 == 0 or run_id == 7
                else rng.uniform(0.2, 2)
            ),
            None if index % 13 == 0 else NOON + timedelta(minutes=index),
        )
        for run_id in [*range(8), 99]
        for index in range(-1, 65)
        if (run_id, index) != (1, 40)
    ]
    return {"embed_runs": runs, "batch_timings": timings + timings[::5]}
