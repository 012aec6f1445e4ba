"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

from shardloom.llm import queries
from shardloom.llm.pii import BootstrapConfig, detect_pii, redact
from tests.llm import support
from tests.llm.support import create_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_sample_corpus_spans_match_reference(spark, sample_tables):
    expected = []
    for doc_id, text in support.read_sample_rows(
        sample_tables, "documents", "doc_id", "text"
    ):
        spans = reference_spans(text)
        counts = Counter(kind for *_, kind in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in FORMATS),
                digest,
                serialized,
                len(spans),
            )
        )

    result = queries.personal_data_spans(spark, sample_tables)

    assert sorted(result.collect()) == sorted(expected)
    assert not support.uses_python_udf(result)


def test_regex_detection_on_edge_cases_and_fuzzed_input(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ ()😀\n0",
        "25",
        "256",
        "0001",
        "1.2",
        "b.c",
        "+1 555",
        "4111111111111111",
    ]
    fuzzed = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows = [
        *support.make_edge_case_documents(),
        *enumerate([*fuzzed, "a@b.c_d@e.f", "1.2.3.4 " * 5000]),
    ]
    non_pii_texts = [
        "a" * 200_000 + "@",
        "7" * 200_000,
        "1 " * 100_000,
        "x@" + "-" * 100_000,
    ]

    result = detect_pii(
        create_documents_df(spark, [*rows, *enumerate(non_pii_texts)])
    ).collect()

    assert len(result) == len(rows) + len(non_pii_texts)
    for row in result:
        regex_spans = [span[:3] for span in row.spans if not span.learned]
        assert regex_spans == (
            [] if row.text in non_pii_texts else reference_spans(row.text)
        )
    support.assert_columns_preserved(result[0], "spans")


def test_high_confidence_patterns_find_new_identifiers_across_rounds(spark):
    known_numbers = [f"+1 (555) 010-00{i}0" for i in range(8)]
    local_numbers = [f"555-01{i}9" for i in range(4)]
    cases = {
        **{
            f"Ring {number}": "Ring [PHONE]" for number in known_numbers + local_numbers
        },
        # "fax" is supported only by numbers learned from "ring", so 555-7777 needs a second round.
        **{
            f"Fax: {number}.": "Fax: [PHONE]."
            for number in [*local_numbers, "555-7777"]
        },
        "😀 555-7777": "😀 [PHONE]",
        # "the" has enough support but low confidence, as it mostly precedes non-PII words.
        **{f"the {number}": "the [PHONE]" for number in known_numbers[:4]},
        **{
            text: text
            for text in ["the 20240301 run", "the cat " * 20, "order 12345678", None]
        },
        **{f'token = "k3y{i}abc"': 'token = "[SECRET]"' for i in range(5)},
        "+4111111111111111@x.test!": "[EMAIL]!",
    }
    seed_rows = [
        *((f"K3Y{i}ABC", "secret") for i in range(3)),
        (None, "secret"),
        ("12345678", None),
    ]
    seeds = support.create_df(spark, seed_rows, "value string, kind string")

    result = redact(create_documents_df(spark, enumerate(cases)), seeds).select(
        "doc_id", "text"
    )

    assert [text for _, text in sorted(result.collect())] == list(cases.values())


def test_empty_input(spark):
    assert not redact(create_documents_df(spark, [])).collect()


def test_redacts_arbitrary_seed_values_without_python_udf(spark, tiny_broadcasts):
    seed_values = [
        "A1234",
        "Jane Roe",
        "janeroe",
        "AB12345",
        "O'Neil-Roe",
        "山田",
        "x",
        " ",
        "n " * 300,
    ]
    cases = {
        "A1234, Jane Roe, janeroe and AB12345.": "[ID], [ID], [ID] and [ID].",
        "😀 JANE\n roe (o'neil-roe)": "😀 [ID] ([ID])",
        "私は山田です x": "私は[ID]です [ID]",
        "word " * 299 + "Jane Roe " * 400: "word " * 299 + "[ID] " * 400,
        "a " + "n " * 300 + "b": "a [ID] b",
        **{text: text for text in ["Jane Roebuck, A12345, Jane, xx", "", None]},
    }
    seeds = support.create_df(
        spark, [(value, "id") for value in seed_values], "value string, kind string"
    )

    result = redact(create_documents_df(spark, enumerate(cases)), seeds)

    assert [row.text for row in result.orderBy("doc_id").collect()] == list(
        cases.values()
    )
    assert not support.uses_python_udf(result)


def reference_bootstrap(texts, seeds, config):
    """Bootstrap identifiers from three-word texts where only the middle word can be a candidate."""
    candidates = defaultdict(set)
    non_candidate_counts = Counter()
    for before, middle, after in map(str.split, texts):
        non_candidate_counts.update(
            (side, word) for side in "<>" for word in (before, after)
        )
        if re.fullmatch(config.candidate, middle):
            for pattern in (("<", before), (">", after)):
                candidates[pattern].add(middle)
                non_candidate_counts[pattern] -= 1
    known = {value: (1, kind) for value, kind in seeds}
    for _ in range(config.max_rounds):
        error_probs = defaultdict(lambda: defaultdict(lambda: 1))
        for pattern, values in candidates.items():
            by_kind = defaultdict(list)
            for confidence, kind in filter(None, map(known.get, values)):
                by_kind[kind].append(
                    confidence / (len(values) + non_candidate_counts[pattern])
                )
            supported = [
                (sum(v), k) for k, v in by_kind.items() if len(v) >= config.min_support
            ]
            confidence, kind = max(supported, default=(0, None))
            if round(confidence, 9) >= config.min_confidence:
                for value in values - known.keys():
                    error_probs[value][kind] *= 1 - confidence
        known |= {
            value: max((1 - p, k) for k, p in probs.items())
            for value, probs in error_probs.items()
        }
    return {value: kind for value, (_, kind) in known.items()}


def test_bootstrap_with_custom_candidate_pattern_matches_reference(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwx"
    names = [f"N{a}{b}" for a in letters[:10] for b in letters[:10]]
    # Names with nearby indices tend to share context words, so confidence propagates over several rounds.
    texts = [
        " ".join([letters[n // 5 + rng.randrange(3)], names[n], letters[n // 7] * 2])
        for n in rng.choices(range(100), k=250)
    ]
    texts += [
        f"{rng.choice(letters)} plain {rng.choice(letters) * 2}" for _ in range(40)
    ]
    seed_rows = [
        *((name, "person") for name in names[:6]),
        *((name, "town") for name in names[-7:]),
    ]
    config = BootstrapConfig(
        min_confidence=0.13, max_rounds=3, candidate="N[a-z]+", min_length=3
    )
    seeds = support.create_df(spark, seed_rows, "value string, kind string")

    result = detect_pii(
        create_documents_df(spark, enumerate(texts)), seeds, config
    ).collect()

    expected = reference_bootstrap(texts, seed_rows, config)
    assert (
        len(reference_bootstrap(texts, seed_rows, replace(config, max_rounds=1)))
        < len(expected)
        < 90
    )
    for row in result:
        kind = expected.get(row.text.split()[1])
        assert [span.kind for span in row.spans] == ([kind] if kind else [])
