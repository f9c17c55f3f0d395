"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _coverage_mask(length, starts, window_size):
    mask = np.zeros(length, bool)
    for start in starts:
        mask[start : start + window_size] = True
    return mask


def _mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def remove_repeated_bytes_naive(texts, window_size, only=bool):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded_texts
    ]
    counts = Counter(key for keys in window_hashes for key in keys)
    for data, keys in zip(encoded_texts, window_hashes):
        mask = _coverage_mask(
            len(data),
            (start for start, key in enumerate(keys) if counts[key] > 1),
            window_size,
        )
        for start, end in _mask_to_spans(mask):
            mask[start:end] = only(data[start:end])
        yield _mask_to_spans(mask), np.frombuffer(data, np.uint8)[~mask].tobytes()


def remove_repeated_passages_naive(rows, window_size):
    """Yield the removed spans and remaining words for each (id, text) row."""
    documents = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    window_hashes = [
        [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for _, words in documents
    ]
    min_doc_ids = {}
    for (doc_id, _), keys in zip(documents, window_hashes):
        for key in keys:
            min_doc_ids[key] = min(min_doc_ids.get(key, doc_id), doc_id)
    for (doc_id, words), keys in zip(documents, window_hashes):
        mask = _coverage_mask(
            len(words),
            (start for start, key in enumerate(keys) if min_doc_ids[key] < doc_id),
            window_size,
        )
        yield _mask_to_spans(mask), [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


def near_duplicate_classes(rows, shingle_size=5, threshold=0.8):
    """Return (id, minimum id in its connected component, link count) for each (id, text) row."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    components = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                components[a].update(components[b])
                for index in components[b]:
                    components[index] = components[a]
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (row[0], min_ids[index], link_counts[index]) for index, row in enumerate(rows)
    ]


def top_inner_products(ids, vectors, query_ids, k):
    """Yield (query id, rank, id, score) for each query's top k neighbors by inner product."""
    ids = np.asarray(ids)
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id][0]).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        )


def mix_targets(sizes, weights, budget_ratio, max_epochs):
    """Return each source's target size, allocating by weight and redistributing any excess over the epoch cap."""
    targets, budget, weights = {}, budget_ratio * sum(sizes.values()), dict(weights)
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    bins_by_free_space = np.zeros(capacity + 1, int)
    num_sequences = 0
    for length in sorted(lengths, reverse=True):
        candidates = np.flatnonzero(bins_by_free_space[length:])
        free_space = length + candidates[0] if len(candidates) else capacity
        bins_by_free_space[free_space] -= bool(len(candidates))
        bins_by_free_space[free_space - length] += 1
        num_sequences += not len(candidates)
    return num_sequences
