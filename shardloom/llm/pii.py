"""Detect personally identifiable information (PII) with format rules and learned context patterns.

Rule matches are the seeds, and their surrounding words are the patterns. If a pattern mostly
occurs with known identifiers of one kind, that label propagates to its other candidates. For
example, "call me on" finds phone numbers that no rule covers. Newly labeled identifiers can support
more patterns in later bootstrapping rounds (Agichtein and Gravano, 2000). Only native Spark
operators are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    try_element_at,
    unhex,
    upper,
)

from shardloom.functions import evaluate_once
from shardloom.llm.columns import (
    let,
    find_match_spans,
    named_struct,
    replace_spans,
    sanitize_text,
)
from shardloom.llm.joins import unique_column_name, with_lookup_column
from shardloom.llm.pii_rules import may_contain_pii, rule_spans
from shardloom.llm.pii_seeds import find_seed_occurrences
from shardloom.operators.skew import fits_broadcast, lookup
from shardloom.runtime.workspace import materialize, rolling_table, stored

# Candidate identifiers: grouped digits, or a token containing a digit or an @.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9._%+@-])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+|\p{L}[\p{L}._%+-]*+(?=[0-9@]))"
    r"(?:[._%+@-]*+[\p{L}0-9]++)*+"
)
_CONTEXT_WORD_PATTERN = r"\p{L}+"
# Words count as context if they lie within this many characters of a candidate.
_CONTEXT_WINDOW_SIZE = 64
_CHUNK_WORDS = 4096
_PATTERN_COLUMNS = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Candidate selection, pattern thresholds and the round limit for bootstrapping.

    Candidates are matches of the Java regular expression ``candidate`` with at least
    ``min_length`` characters. The default matches grouped digits and tokens containing a digit or
    an @. Neither setting restricts the format rules or user-supplied seeds.

    A pattern needs ``min_support`` distinct known identifiers of one kind. Its confidence is the
    sum of their confidences divided by its filler count: the number of distinct candidates plus
    all other occurrences of its phrase in the corpus.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    max_rounds: int = 5
    candidate: str = _CANDIDATE_PATTERN
    min_length: int = 6


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column of (start, end, kind, learned) structs, sorted by start.

    Spans from the format rules are always kept. ``seeds`` (value, kind) can supply additional
    identifiers of any kind, format and length; rows containing a null are ignored. Seeds match
    anywhere except inside a word, ignoring case and whitespace, and are reported alongside rule
    spans. A learned identifier matches wherever it is a candidate, ignoring case.

    Duplicate texts get the same spans regardless of doc_id and add no support. Null and empty
    texts have no spans, and very long texts are searched in full. An existing ``spans`` column is
    replaced and other columns pass through. Empty input returns no rows.
    """
    all_mentions = _find_candidate_mentions(docs, config)
    if seeds is not None:
        all_mentions = all_mentions.unionByName(
            _find_seed_mentions(docs, seeds, config), allowMissingColumns=True
        )
    with stored(all_mentions) as mentions:
        labels = mentions.select("instance", "kind")
        if seeds is not None:
            seed_labels = seeds.select(
                _hash_identifier(col("value")).alias("instance"), "kind"
            )
            labels = labels.unionByName(seed_labels)
        labels = labels.dropna().groupBy("instance").agg(F.min("kind").alias("kind"))
        graph = _build_pattern_graph(docs, mentions, config.min_support)
        labels = _propagate_labels(
            graph, labels.withColumn("confidence", lit(1.0)), config
        )

        unmatched = mentions.filter("kind IS NULL").select(
            "key", "start", "end", "instance"
        )
        span = struct("start", "end", "kind", lit(True).alias("learned"))
        learned_spans = materialize(
            lookup(unmatched, labels, ["instance"])
            .groupBy("key")
            .agg(collect_set(span).alias("value"))
        )
    annotated = docs.withColumn("spans", let(sanitize_text("text"), rule_spans))
    learned_col = unique_column_name(annotated, "learned")
    spans = array_sort(
        concat("spans", coalesce(learned_col, array())),
        lambda left, right: left["start"] - right["start"],
    )
    return (
        with_lookup_column(annotated, learned_col, _text_hash(), learned_spans)
        .withColumn("spans", spans)
        .drop(learned_col)
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Run ``detect_pii`` and replace each span with a placeholder such as ``[EMAIL]``.

    Span offsets refer to the original text. Null texts stay null.
    """

    def make_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    annotated = detect_pii(docs, seeds, config)
    return annotated.withColumn(
        "text", replace_spans(col("text"), col("spans"), make_placeholder)
    )


def _text_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _hash_identifier(value: Column) -> Column:
    """Hash an identifier to a fixed-size key so it never reaches scratch space in plaintext."""
    return unhex(sha2(lower(value), 256))


def _context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD_PATTERN), 0)


def _context_patterns(before: Column, after: Column) -> Column:
    """Extract the nearest unigram and bigram on each side of a candidate."""
    # Pad so that a complete first or last word is not mistaken for a truncated one.
    left = F.right(concat(lit(" "), before), lit(_CONTEXT_WINDOW_SIZE))
    right = F.left(concat(after, lit(" ")), lit(_CONTEXT_WINDOW_SIZE))

    def extract_patterns(
        side: str, text: Column, unigram_index: int, bigram_indices: tuple[int, int]
    ) -> Column:
        def build_patterns(words: Column) -> Column:
            unigram, first, second = (
                try_element_at(words, lit(i)) for i in (unigram_index, *bigram_indices)
            )
            bigram = concat(first, lit(" "), second)
            return array(
                *(
                    named_struct(side=lit(side), phrase=phrase)
                    for phrase in (unigram, bigram)
                )
            )

        return let(_context_words(text), build_patterns)

    patterns = concat(
        extract_patterns(
            "before",
            regexp_replace(left, rf"^{_CONTEXT_WORD_PATTERN}", ""),
            -1,
            (-2, -1),
        ),
        extract_patterns(
            "after", regexp_replace(right, rf"{_CONTEXT_WORD_PATTERN}\z", ""), 1, (1, 2)
        ),
    )
    return F.filter(patterns, lambda pattern: pattern["phrase"].isNotNull())


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_text_hash().alias("key"), sanitize_text("text").alias("text"))


def _find_candidate_mentions(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return every candidate mention with its context patterns and rule-assigned kind, if any."""
    if config.candidate == _CANDIDATE_PATTERN:
        docs = docs.filter(may_contain_pii(col("text")))
    return (
        _keyed_texts(docs)
        .select("key", inline(find_match_spans(col("text"), config.candidate)))
        .filter(length("value") >= config.min_length)
        .select(
            "key",
            "start",
            "end",
            _hash_identifier(col("value")).alias("instance"),
            get(rule_spans(col("value")), 0)["kind"].alias("kind"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )


def _find_seed_mentions(
    docs: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return every occurrence of a seed.

    Seeds that are also candidates get null patterns, as the candidate mentions already have them.
    """
    value = col("value")
    matches_pattern = value.rlike(rf"\A(?:{config.candidate})\z")
    is_candidate = matches_pattern & (length(value) >= config.min_length)
    seed = named_struct(
        instance=_hash_identifier(value), is_candidate=is_candidate
    ).alias("seed")
    valid_seeds = seeds.select("value", "kind").dropna().select("value", seed)
    return find_seed_occurrences(
        _keyed_texts(docs), valid_seeds, _context_patterns
    ).selectExpr(
        "key",
        "start",
        "end",
        "seed.instance",
        "if(seed.is_candidate, NULL, context) AS patterns",
    )


def _count_phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count occurrences of the given unigrams and bigrams across the corpus."""
    # Tokenize long texts in chunks. The next chunk's first word completes the boundary bigram.
    chunk_pattern = rf"\G(?:\P{{L}}*+{_CONTEXT_WORD_PATTERN}+){{1,{_CHUNK_WORDS}}}+"
    chunks = regexp_extract_all(sanitize_text("text"), lit(chunk_pattern), 0)
    next_word = lower(
        regexp_extract(expr("get(pieces, n + 1)"), _CONTEXT_WORD_PATTERN, 0)
    )
    bigram_sql = "concat(word, ' ', coalesce(get(words, i + 1), after))"
    occurrences = (
        docs.select(evaluate_once(chunks).alias("pieces"))
        .selectExpr("pieces", "posexplode(pieces) AS (n, piece)")
        .select(
            evaluate_once(_context_words(col("piece"))).alias("words"),
            next_word.alias("after"),
        )
        .selectExpr("*", "posexplode(words) AS (i, word)")
        .selectExpr(f"explode(array(word, {bigram_sql})) AS phrase")
    )
    if fits_broadcast(phrases):
        occurrences = occurrences.join(broadcast(phrases), "phrase", "left_semi")
    return occurrences.groupBy("phrase").agg(count("*").alias("n_uses"))


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return the edges between patterns and candidates as (side, phrase, n_fillers, instance)."""
    edges = materialize(
        mentions.select("instance", inline("patterns"))
        .groupBy(*_PATTERN_COLUMNS, "instance")
        .count()
    )
    patterns = materialize(
        edges.groupBy(_PATTERN_COLUMNS)
        .agg(count("*").alias("n_instances"), F.sum("count").alias("n_mentions"))
        .filter(col("n_instances") >= min_support)
    )
    phrase_counts = _count_phrase_occurrences(docs, patterns.select("phrase"))
    pattern_stats = materialize(
        patterns.join(phrase_counts, "phrase", "left").selectExpr(
            *_PATTERN_COLUMNS,
            "n_instances",
            "n_instances + greatest(n_uses - n_mentions, 0) AS n_fillers",
        )
    )
    graph = lookup(edges, pattern_stats, _PATTERN_COLUMNS, frequency="n_instances")
    return materialize(graph.select(*_PATTERN_COLUMNS, "n_fillers", "instance"))


def _propagate_labels(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and label candidates until convergence or ``max_rounds``.

    A candidate's confidence is the probability that at least one of its trusted patterns is
    correct. It is frozen once the candidate is accepted, to prevent self-reinforcement.
    """
    with rolling_table() as checkpoint:
        labels = checkpoint(seeds)
        for _ in range(config.max_rounds):
            trusted_patterns = materialize(
                _select_trusted_patterns(graph, labels, config)
            )
            if trusted_patterns.isEmpty():
                break
            candidate_scores = (
                lookup(graph, trusted_patterns, _PATTERN_COLUMNS)
                .groupBy("instance", "kind")
                .agg(F.round(1 - product(1 - col("confidence")), 9).alias("confidence"))
            )
            predicted_labels = _select_most_likely_kind(candidate_scores, ["instance"])
            new_labels = materialize(
                predicted_labels.join(labels, "instance", "left_anti")
            )
            if new_labels.isEmpty():
                break
            labels = checkpoint(labels.unionByName(new_labels))
        return materialize(labels.select("instance", "kind"))


def _select_trusted_patterns(
    graph: DataFrame, labels: DataFrame, config: BootstrapConfig
) -> DataFrame:
    pattern_scores = (
        lookup(graph, labels, ["instance"])
        .groupBy(*_PATTERN_COLUMNS, "kind")
        .agg(
            count("*").alias("support"),
            expr("round(sum(confidence) / max(n_fillers), 9) AS confidence"),
        )
        .filter(col("support") >= config.min_support)
        .filter(col("confidence") >= config.min_confidence)
    )
    return _select_most_likely_kind(pattern_scores, _PATTERN_COLUMNS)


def _select_most_likely_kind(scores: DataFrame, key_columns: list[str]) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return scores.groupBy(key_columns).agg(best).select(*key_columns, "best.*")
