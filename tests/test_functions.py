from __future__ import annotations

import json
import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shardloom.functions.names import natural_sort_key, output_shard_name, shard_name
from shardloom.functions.text import terms, url_host
from shardloom.functions.vectors import vector_validation_error
from shardloom.operators.articles import (
    LINE_KEY,
    filter_articles,
    number_articles,
    parse_lines,
)
from shardloom.operators.members import decode_members
from shardloom.runtime.workspace import checkpoint
from tests.support import brute_force as brute
from tests.support.compare import get_physical_plan
from tests.support.made_up import EDGE_CASE_LINES

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=2), children, max_size=2),
    max_leaves=3,
)
records = st.dictionaries(st.sampled_from(["url", "text", "Text"]), json_values).map(
    json.dumps
)
corrupted_records = st.builds(
    lambda line, position, replacement: line[:position]
    + replacement
    + line[position + 1 :],
    records,
    st.integers(0, 12),
    st.sampled_from(["", ",", "]", "}", '"', "0", " ", "\t"]),
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_parsed_as_python_does(spark, lines):
    parsed = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "raw_line string")
    )
    for row in parsed.collect():
        value = brute.parse_json(row.raw_line)
        record = value if isinstance(value, dict) else {}
        error_status = "malformed" if value is brute.MALFORMED else "not_object"
        status = "ok" if record is value else error_status
        outcome = (
            "rejected"
            if status != "ok"
            else "article" if record.get("text") else "empty"
        )
        string_fields = [
            v if isinstance(v := record.get(key), str) else None
            for key in ("url", "text")
        ]
        assert [row.status, row.outcome, row.url, row.text] == [
            status,
            outcome,
            *string_fields,
        ], row


def test_edge_case_lines_match_python_parser(spark):
    extreme_lines = [
        '{"text":1e999}',
        '{"text":-0.0}',
        '{"text":' + "[" * 200 + "]" * 200 + "}",
    ]
    assert_parsed_as_python_does(spark, [*EDGE_CASE_LINES, *extreme_lines])


@few_large_examples
@given(st.lists(records | corrupted_records, min_size=20, max_size=40))
def test_random_lines_match_python_parser(spark, lines):
    assert_parsed_as_python_does(spark, lines)


def test_json_is_parsed_once_for_multiple_fields(spark):
    lines = spark.createDataFrame([("{}",)], "raw_line string")
    plan = get_physical_plan(filter_articles(parse_lines(lines)).filter("embeddable"))
    assert plan.count("parseJson(concat") == 1
    assert "EvalPython" not in plan


OVERSIZED_LINES = [
    '{"url":"u","text":"%s"}' % ("é" + "a" * 22_000_000),
    '{"url":"u","text":"key","%s":null}' % ("k" * 60_000),
    '{"url":"u","text":"number","n":%s}' % ("9" * 5000),
    '{"url":"u","text":"","text":"nesting","x":%s}' % ("[" * 1200 + "]" * 1200),
]


def test_lines_exceeding_spark_limits_match_python_parser_and_keep_article_ids(spark):
    nested_json = "[" * 1200 + "]" * 1200
    nested_lines = [
        nested_json,
        nested_json[:-1],
        f'{{"text":{nested_json}}}',
        f'{{"text":{{}},"x":{nested_json}}}',
    ]
    assert_parsed_as_python_does(
        spark, [*nested_lines, OVERSIZED_LINES[2] + "x", f'{{"x":[{nested_json},NaN]}}']
    )

    lines = pa.table(
        {"line_no": range(5), "raw_line": [*OVERSIZED_LINES, '{"text":"last"}']}
    )
    lines_df = spark.createDataFrame(lines).selectExpr(
        "'AA' subfolder", "'f' file_name", "*"
    )
    articles = filter_articles(parse_lines(lines_df)).selectExpr(
        *LINE_KEY, "length(text) AS n"
    )
    numbered = number_articles(checkpoint(articles)).select("article_id", "n")
    assert sorted(numbered.collect()) == list(enumerate([22_000_001, 3, 6, 7, 4]))


def beyond_the_limits(line):
    """Make a line exceed Spark's JSON parser limits.

    Prepend an oversized numeric field to its first object, or wrap the line in deeply nested
    arrays if it has no object.
    """
    if "{" in line:
        return line.replace("{", '{"n":%s,' % ("9" * 1100), 1)
    return "[" * 1100 + line + "]" * 1100


@few_large_examples
@given(st.lists(records | corrupted_records, min_size=60, max_size=80))
def test_random_lines_exceeding_spark_limits_match_python_parser(spark, lines):
    assert_parsed_as_python_does(spark, list(map(beyond_the_limits, lines)))


def test_edge_case_lines_exceeding_spark_limits_match_python_parser(spark):
    values = [
        "{ }",
        "[ ]",
        "[[]]",
        '{"text":""}',
        "0." + "0" * 1100,
        "1" * 1100,
        "false ",
        "01",
    ]
    values += [r'"]}\"\\"', r'"é🌍,"', r'"\q"', r'"\u12"', "'a'", '"\t"', "[1}"]
    values += ['"%s"' % (r"a\n" * 100_000)]
    lines = [
        f'{{"url":"u", "te\\u0078t" : {v}{suffix}'
        for v in values
        for suffix in ("}", ',"x":[1]}')
    ]
    lines += [
        '{"text":"a"},"b":1',
        '{"text":"a"},1',
        '{"text":"a"}],"b":[1',
        '{"text":"a"}}',
    ]
    lines += [
        '{"text":"a"},"reached":true}',
        '{"x":{"text":"inner"},"y":["url",{"url":"u"}]}',
    ]
    lines += filter(None, EDGE_CASE_LINES)
    assert_parsed_as_python_does(spark, list(map(beyond_the_limits, lines)))


def test_deep_nesting_does_not_overflow_stack(spark):
    nested_json = '{"text":"a","x":%s}' % ('[{"k":' * 100_000 + "1" + "}]" * 100_000)
    lines = spark.createDataFrame(
        pa.table({"raw_line": [nested_json, nested_json[:-2], None]})
    )
    parsed = parse_lines(lines).select("status", "text")
    assert parsed.collect() == [("ok", "a"), ("malformed", None), ("malformed", None)]


def test_members_exceeding_spark_limits_decode_as_documents(spark):
    contents = pa.table({"content": [line.encode() for line in OVERSIZED_LINES]})
    members = spark.createDataFrame(contents).withColumn("is_file", lit(True))
    decoded = decode_members(members).selectExpr("status", "url", "left(text, 3)")
    assert decoded.collect() == [
        ("ok", "u", prefix) for prefix in ("éaa", "key", "num", "nes")
    ]


def test_terms_tokenizes_alphanumeric_sequences(spark):
    texts = [None, "", "–", "Größe_x2 ÉTÉ", "e\u0301a", "КНИГА\xa0カセ🌍½", "it's 3.5"]
    assert evaluate(spark, terms("value"), texts) == [
        brute.terms(text) for text in texts
    ]


def test_natural_sort_compares_digit_sequences_numerically(spark):
    expected = ["9x", "10x", "AA", "a", "a0", "a00", "a0b", "a02", "a2", "a2b1", "a10"]
    expected += ["a" + "9" * 25, "a1" + "0" * 25, "a 1", "aa", "a٣"]
    names = spark.createDataFrame(
        [(name,) for name in reversed(expected)], "name string"
    )
    assert [
        row.name for row in names.orderBy(natural_sort_key("name"), "name").collect()
    ] == expected


def test_shard_name_zero_pads_without_truncating(spark):
    names = evaluate(spark, shard_name("value", lit(1234567)), [3], "bigint")
    assert names == ["data-000003-1234567.tar"]


def test_output_shard_name_replaces_every_tar_suffix(spark):
    names = evaluate(spark, output_shard_name("value"), ["a.tar.old.tar"])
    assert names == ["a_embeddings.tar.old_embeddings.tar"]


def test_url_host_excludes_port_path_query_and_fragment(spark):
    urls = ["https://A.example:1/", "x://b?c://d", "x://c#d", "x:///", "none", None]
    assert evaluate(spark, url_host("value"), urls) == [
        "a.example",
        "b",
        "c",
        "",
        None,
        None,
    ]


def test_vector_validation_reports_error_reason(spark):
    vectors = [[1.0, -0.0], None, [1.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    errors = evaluate(
        spark, vector_validation_error("value", 2), vectors, "array<float>"
    )
    assert errors == [
        None,
        "missing",
        "wrong_length",
        "null_component",
        "not_finite",
        "not_finite",
    ]
