"""Brute-force, error-bound and accuracy checks for queries that have no SQL equivalent.

Each check takes a query result and its input tables directory. Checks that compute a quality
metric return it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tests.support import brute_force as brute
from tests.support.compare import to_tuples, assert_same_rows

# Maximum number of evenly spaced documents whose neighbours are verified by brute force.
_AUDIT_SAMPLE_SIZE = 1000


def check_shard_verdicts(result: pa.Table, tables_dir: str) -> None:
    def build_expected_row(name: str, content: bytes) -> tuple:
        members = brute.read_tar(content)
        if not brute.is_shard_name(name) or members is None:
            return (
                name,
                "unreadable" if brute.is_shard_name(name) else "skipped",
                *[None] * 5,
            )
        files = {
            position: data
            for position, (_, data) in enumerate(members)
            if data is not None
        }
        invalid = [
            position
            for position, data in files.items()
            if not brute.parse_document(data)
        ]
        status = "bad_members" if invalid else "ok" if members else "empty"
        counts = len(members), len(files) - len(invalid), len(invalid)
        return (
            name,
            status,
            *counts,
            min(invalid, default=None),
            len(members) - len(dict(members)),
        )

    archives = brute.read_rows(tables_dir, "shard_archives")
    assert_same_rows(
        to_tuples(result),
        [build_expected_row(a["file_name"], a["content"]) for a in archives],
    )


def check_rate_quantiles(result: pa.Table, tables_dir: str) -> None:
    runs = {run["run_id"]: run for run in brute.read_rows(tables_dir, "embed_runs")}
    timings = brute.read_rows(tables_dir, "batch_timings")
    durations = {(r["run_id"], r["batch_idx"]): r["seconds"] or 0 for r in timings}
    groups = defaultdict(list)
    for (run_id, batch_idx), seconds in durations.items():
        if (run := runs.get(run_id)) and batch_idx >= 3 and 0 < seconds < math.inf:
            device = "unknown" if run["device"] is None else run["device"]
            config = device, run["batch_size"], run["half_precision"]
            groups[config].append(run["batch_size"] / seconds)
    rows = to_tuples(result)
    expected = [
        (*config, len(rates), float(np.mean(rates))) for config, rates in groups.items()
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        rates = np.array(groups[row[:3]])
        for quantile, value in zip((0.05, 0.5, 0.95), row[5:]):
            assert value in rates
            assert (rates < value).mean() <= quantile + 0.01
            assert (rates <= value).mean() >= quantile - 0.01


def check_size_estimates(result: pa.Table, tables_dir: str) -> None:
    terms = defaultdict(Counter)
    urls = defaultdict(list, {"(all)": []})
    for doc in brute.read_rows(tables_dir, "corpus_docs"):
        doc_terms = brute.terms(doc["text"])
        for shard in (doc["shard"], "(all)"):
            terms[shard].update(doc_terms)
            urls[shard].append(doc["url"])
    assert sorted(result["shard"].to_pylist()) == sorted(urls)
    for shard, n_docs, n_terms, *estimates in to_tuples(result):
        assert (n_docs, n_terms) == (len(urls[shard]), terms[shard].total())
        for estimate, exact in zip(
            estimates, (len(terms[shard]), len(set(urls[shard]) - {None}))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def check_projection(result: pa.Table, tables_dir: str) -> None:
    ids, points = brute.read_document_vectors(tables_dir)
    result = result.sort_by("doc_id").to_pydict()
    assert result["doc_id"] == ids.tolist()
    centred = points - points.mean(axis=0)
    reduced = np.array(result["reduced"])
    eigenvalues = np.linalg.eigvalsh(centred.T @ centred)[::-1][:16]
    assert np.allclose(
        reduced.T @ reduced, np.diag(eigenvalues), atol=1e-9 * eigenvalues[0]
    )
    assert np.allclose(reduced.mean(axis=0), 0)
    assert np.allclose(
        np.square(reduced).sum(1) + result["sq_error"], np.square(centred).sum(1)
    )


def _check_assignment(points: np.ndarray, codes: np.ndarray, k: int) -> float:
    """Check that identical points share a code, and return the within-cluster sum of squares."""
    assert 0 <= codes.min() and codes.max() < k
    points_with_codes = np.column_stack([points, codes])
    assert len(np.unique(points_with_codes, axis=0)) == len(np.unique(points, axis=0))
    return sum(
        points[codes == c].var(axis=0).sum() * (codes == c).sum() for c in set(codes)
    )


def check_index(result: pa.Table, tables_dir: str) -> float:
    ids, points = brute.read_document_vectors(tables_dir)
    result = result.sort_by("doc_id").to_pydict()
    assert result["doc_id"] == ids.tolist()
    k = math.ceil(math.sqrt(len(ids)))
    min_error = _check_assignment(points, np.array(result["list_id"]), k)
    error = sum(result["sq_distance"])
    baseline_error = brute.run_lloyd_kmeans(points, k)[2].sum()
    assert min_error * (1 - 1e-9) <= error <= 1.2 * baseline_error
    return error / baseline_error


def check_even_lists(result: pa.Table, tables_dir: str) -> float:
    ids, points = brute.read_document_vectors(tables_dir)
    result = result.sort_by("doc_id").to_pydict()
    assert (result["doc_id"], result["embedding"]) == (ids.tolist(), points.tolist())
    old_list_ids = np.array(result["old_list_id"])
    new_list_ids = np.array(result["list_id"])
    assert (
        old_list_ids == brute.sq_distances(points, points[:16]).argmin(axis=1)
    ).all()

    def is_in_balanced_list(list_ids: np.ndarray) -> np.ndarray:
        sizes = np.bincount(list_ids)[list_ids]
        return (len(ids) // 40 <= sizes) & (sizes <= math.ceil(len(ids) / 10))

    rebalanced = ~is_in_balanced_list(old_list_ids)
    assert (
        is_in_balanced_list(new_list_ids).all()
        and (old_list_ids == new_list_ids)[~rebalanced].all()
    )
    list_ids, list_indices = np.unique(new_list_ids, return_inverse=True)
    distances = brute.sq_distances(
        points, [points[new_list_ids == list_id].mean(axis=0) for list_id in list_ids]
    )
    nearest_fraction = (
        distances[np.arange(len(ids)), list_indices] <= distances.min(axis=1) + 1e-9
    )[rebalanced].mean()
    assert rebalanced.sum() < 200 or nearest_fraction >= 0.65
    return nearest_fraction


def check_codes(result: pa.Table, tables_dir: str) -> float:
    ids, points = brute.read_document_vectors(tables_dir)
    result = result.sort_by("doc_id").to_pydict()
    assert result["doc_id"] == ids.tolist()
    subvectors = np.hsplit(points, 8)
    codes = np.array(result["codes"]).T
    min_error = sum(
        _check_assignment(*pair, 256) for pair in zip(subvectors, codes, strict=True)
    )
    error = sum(result["sq_error"])
    baseline_error = sum(brute.run_lloyd_kmeans(p, 256)[2].sum() for p in subvectors)
    assert min_error * (1 - 1e-9) <= error <= 0.001 + 1.2 * baseline_error
    return error / max(baseline_error, 0.001)


def check_centroids(result: pa.Table, tables_dir: str) -> None:
    centroids, assignments, errors = brute.run_lloyd_kmeans(
        brute.read_document_vectors(tables_dir)[1], 16
    )
    expected = [
        (
            index,
            centroid,
            int((assignments == index).sum()),
            float(errors[assignments == index].sum()),
        )
        for index, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(to_tuples(result), expected)


def check_probe_recall(result: pa.Table, tables_dir: str) -> None:
    points = brute.read_document_vectors(tables_dir)[1]
    queries = brute.read_query_vectors(tables_dir)[1]
    centroids, assignments, _ = brute.run_lloyd_kmeans(points, 16)
    probe_order = brute.sq_distances(queries, centroids).argsort(axis=1, kind="stable")
    probe_ranks = probe_order.argsort(axis=1)[:, assignments]
    top_indices = (-(queries @ points.T).round(6)).argsort(axis=1, kind="stable")[
        :, :10
    ]
    top_probe_ranks = np.take_along_axis(probe_ranks, top_indices, 1)
    expected = [
        (n, int((probe_ranks < n).sum()), int(retrieved.sum()), float(retrieved.mean()))
        for n, retrieved in ((n, top_probe_ranks < n) for n in (1, 2, 4, 8, 16))
    ]
    assert_same_rows(to_tuples(result), expected)


def _check_recall(
    result: pa.Table,
    query_ids: Sequence[int],
    doc_ids: np.ndarray,
    score_fn: Callable[[int], np.ndarray],
    k: int,
) -> float:
    """Check (query, rank, doc, score) rows against exact scores and return recall@k.

    ``score_fn`` must return -inf for excluded documents.
    """
    hits = defaultdict(list)
    for query_id, *hit in sorted(to_tuples(result)):
        hits[query_id].append(hit)
    assert set(hits) <= set(query_ids)
    n_found = n_expected = 0
    for row in range(0, len(query_ids), len(query_ids) // _AUDIT_SAMPLE_SIZE + 1):
        exact = score_fn(row)
        top_scores = np.sort(exact[exact > -np.inf])[::-1][:k]
        ranks, docs, scores = (
            zip(*hits[query_ids[row]]) if hits[query_ids[row]] else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(top_scores) + 1))
        assert len(set(docs)) == len(docs)
        assert np.allclose(
            scores, exact[np.searchsorted(doc_ids, docs)], rtol=1e-9, atol=1e-10
        )
        sort_keys = [(-round(score, 6), doc) for doc, score in zip(docs, scores)]
        assert sort_keys == sorted(sort_keys)
        n_found += sum(score >= top_scores[-1] - 1e-6 for score in scores)
        n_expected += len(top_scores)
    return n_found / n_expected if n_expected else 1.0


def check_approximate_search(result: pa.Table, tables_dir: str) -> float:
    doc_ids, points = brute.read_document_vectors(tables_dir)
    query_ids, queries = brute.read_query_vectors(tables_dir)
    recall = _check_recall(
        result, query_ids.tolist(), doc_ids, lambda row: points @ queries[row], 10
    )
    assert recall >= 0.9
    return recall


def check_related_by_vector(result: pa.Table, tables_dir: str) -> float:
    ids, points = brute.read_document_vectors(tables_dir)

    def compute_scores(row: int) -> np.ndarray:
        return np.where(ids == ids[row], -np.inf, points @ points[row])

    assert len(result) == len(ids) * min(10, len(ids) - 1)
    recall = _check_recall(result, ids.tolist(), ids, compute_scores, 10)
    assert recall >= 0.9
    return recall


def check_related_by_terms(result: pa.Table, tables_dir: str) -> float:
    tfidf = brute.NormalizedTfidf(tables_dir)

    def compute_scores(row: int) -> np.ndarray:
        cosines = tfidf.cosines_with(row)
        return np.where((cosines > 0) & (tfidf.ids != tfidf.ids[row]), cosines, -np.inf)

    recall = _check_recall(result, tfidf.ids.tolist(), tfidf.ids, compute_scores, 5)
    assert recall >= 0.9
    return recall


def check_singular_values(result: pa.Table, tables_dir: str) -> float:
    expected = np.append(
        brute.NormalizedTfidf(tables_dir).leading_singular_values(), np.zeros(8)
    )[:8]
    result = result.sort_by("component").to_pydict()
    assert result["component"] == list(range(8))
    assert np.allclose(result["singular_value"], expected, rtol=0.01, atol=1e-6)
    return (np.abs(result["singular_value"] - expected) / expected.clip(1e-3)).max()


def _held_out_margin(
    result: pa.Table, tables_dir: str, ids: np.ndarray, similarity_fn: Callable
) -> float:
    """Check predictions and return their held-out accuracy gain over a nearest-centroid baseline."""
    labels = {
        row["doc_id"]: row["topic"] for row in brute.read_rows(tables_dir, "doc_topics")
    }
    topics = np.array([labels.get(doc_id) for doc_id in ids], object)
    labelled_mask = np.array([topic is not None for topic in topics])
    train_mask = labelled_mask & (ids % 5 != 0)
    classes = sorted(set(topics[train_mask]))
    result = result.sort_by("doc_id").to_pydict()
    assert (result["doc_id"], result["in_training"]) == (
        ids.tolist(),
        train_mask.tolist(),
    )
    assert set(result["predicted"]) <= set(classes)
    assert all(1 / len(classes) - 1e-9 <= p <= 1 for p in result["probability"])
    if train_mask.sum() < 400:
        return 0.0
    nearest = np.argmax(
        [similarity_fn(train_mask & (topics == topic)) for topic in classes], axis=0
    )
    predictions = np.array([result["predicted"], np.array(classes)[nearest]], object)
    accuracy, baseline_accuracy = (predictions == topics)[
        :, labelled_mask & ~train_mask
    ].mean(axis=1)
    return accuracy - baseline_accuracy


def check_embedding_classifier(result: pa.Table, tables_dir: str) -> float:
    ids, points = brute.read_document_vectors(tables_dir)

    def compute_centroid_similarity(class_mask: np.ndarray) -> np.ndarray:
        return -np.square(points - points[class_mask].mean(axis=0)).sum(axis=1)

    margin = _held_out_margin(result, tables_dir, ids, compute_centroid_similarity)
    assert margin >= -0.05
    return margin


def check_term_classifier(result: pa.Table, tables_dir: str) -> float:
    tfidf = brute.NormalizedTfidf(tables_dir)

    def compute_centroid_similarity(class_mask: np.ndarray) -> np.ndarray:
        class_sum = tfidf.sum_of_rows(class_mask)
        return tfidf.times(class_sum / np.linalg.norm(class_sum))

    margin = _held_out_margin(
        result, tables_dir, tfidf.ids, compute_centroid_similarity
    )
    assert margin >= -0.1
    return margin


def pairwise_accuracy(
    query_ids: np.ndarray, grades: np.ndarray, scores: np.ndarray
) -> float:
    n_correct = n_pairs = 0
    for query in set(query_ids):
        query_grades = grades[query_ids == query]
        query_scores = scores[query_ids == query]
        is_more_relevant = query_grades[:, None] > query_grades
        n_correct += (
            np.sign(query_scores[:, None] - query_scores)[is_more_relevant] + 1
        ).sum() / 2
        n_pairs += is_more_relevant.sum()
    return n_correct / n_pairs


def check_ranker(result: pa.Table, tables_dir: str) -> float:
    points = dict(zip(*brute.read_document_vectors(tables_dir)))
    queries = dict(zip(*brute.read_query_vectors(tables_dir)))
    grades = {}
    for query, doc, grade in map(
        dict.values, brute.read_rows(tables_dir, "query_judgments")
    ):
        if grade is not None and query in queries and doc in points:
            grades[query, doc] = max(grade, grades.get((query, doc), grade))
    rows = to_tuples(result)
    expected = [
        (query, doc, grade, query % 5 == 0) for (query, doc), grade in grades.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)
    test_rows = [row for row in rows if row[3]]
    n_training = len(rows) - len(test_rows)
    if n_training < 500:
        return 0.0
    query_ids, doc_ids, test_grades, _, scores = map(np.array, zip(*test_rows))
    baseline_scores = np.array(
        [queries[query] @ points[doc] for query, doc in zip(query_ids, doc_ids)]
    )
    accuracy, baseline_accuracy = (
        pairwise_accuracy(query_ids, test_grades, s) for s in (scores, baseline_scores)
    )
    assert accuracy - baseline_accuracy >= (-0.01 if n_training >= 5000 else -0.1)
    return accuracy - baseline_accuracy


def check_text_encoder(result: pa.Table, tables_dir: str) -> float:
    doc_texts = {
        row["doc_id"]: row["text"] for row in brute.read_rows(tables_dir, "corpus_docs")
    }
    query_texts = {
        r["query_id"]: r["query_text"]
        for r in brute.read_rows(tables_dir, "search_queries")
    }
    grades = {}
    for query, doc, grade in map(
        dict.values, brute.read_rows(tables_dir, "query_judgments")
    ):
        if grade is not None and query in query_texts and doc in doc_texts:
            grades[query, doc] = max(grade, grades.get((query, doc), grade))
    rows = to_tuples(result)
    expected = [
        (query, doc, grade, query % 5 == 0) for (query, doc), grade in grades.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    scores_by_text_pair = {}
    for query, doc, *_, score in rows:
        assert math.isfinite(score)
        assert (
            scores_by_text_pair.setdefault((query_texts[query], doc_texts[doc]), score)
            == score
        )
    test_rows = [row for row in rows if row[3]]
    if len(rows) - len(test_rows) < 500:
        return 0.0
    query_ids, _, test_grades, _, scores = map(np.array, zip(*test_rows))
    overlaps = [
        len({*brute.terms(query_texts[q])} & {*brute.terms(doc_texts[d])})
        for q, d, *_ in test_rows
    ]
    accuracy, baseline_accuracy = (
        pairwise_accuracy(query_ids, test_grades, s)
        for s in (scores, np.array(overlaps))
    )
    assert accuracy > baseline_accuracy
    return accuracy - baseline_accuracy


def check_shard_search(result: pa.Table, tables_dir: str) -> float:
    docs = brute.read_shard_documents(tables_dir)
    points = np.array([brute.hash_embed(text, 768) for _, text in docs.values()])
    hits = defaultdict(list)
    for query_id, *hit in sorted(to_tuples(result)):
        hits[query_id].append(hit)
    n_found = 0
    for query in brute.read_rows(tables_dir, "search_queries"):
        query_hits = hits.pop(query["query_id"], [])
        exact = dict(zip(docs, points @ brute.hash_embed(query["query_text"], 768)))
        top_scores = (
            sorted(exact.values())[-10:] if brute.terms(query["query_text"]) else []
        )
        assert [hit[0] for hit in query_hits] == list(range(1, len(top_scores) + 1))
        assert len({tuple(hit[1:3]) for hit in query_hits}) == len(query_hits)
        for _, shard, position, url, score in query_hits:
            assert (
                url == docs[shard, position][0]
                and abs(score - exact[shard, position]) < 1e-6
            )
            n_found += score >= top_scores[0] - 1e-6
    assert not hits and n_found >= 0.9 * len(result)
    return n_found / len(result)
