"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_ngrams(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_true_runs(flags):
    runs, position = [], 0
    for flag, run in groupby(flags):
        start = position
        position = position + len(list(run))
        if flag:
            runs.append((start, position))
    return runs


def compute_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = make_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def remove_repeated_spans(rows, width=50):
    """Return (id, removed spans, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = [True] * width
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((doc_id, find_true_runs(removed_mask), remaining))
    return results


def make_shingle_set(text, width=5):
    words = split_words(lower_ascii(text))
    return set(make_ngrams(words, min(width, len(words)))) if words else set()


def find_near_duplicate_groups(rows, min_percent):
    """Return (id, shingle count, smallest id in the connected component) for each row."""
    shingle_sets = [(doc_id, make_shingle_set(text)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        similar_sizes = 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b))
        if similar_sizes and (overlap := len(a & b)):
            if 100 * overlap >= min_percent * (len(a) + len(b) - overlap):
                low, high = sorted([find_root(id_a), find_root(id_b)])
                parent[high] = low
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    ]


def find_contamination(rows, benchmark_items, width=13):
    """Return (id, word count, matched spans, matched benchmark item ids) for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in make_ngrams(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    match_mask[start : start + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                find_true_runs(match_mask),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def compute_cross_entropies(rows, order, prior_weight):
    """Return (id, target loss, background loss) for each (id, text, in target) row."""
    doc_words = [split_words(lower_ascii(text)) for _, text, _ in rows]
    vocab = {
        word
        for word, n in Counter(w for words in doc_words for w in words).items()
        if n > 1
    }
    bos, eos, unk = object(), object(), object()
    tokens = [[*(w if w in vocab else unk for w in words), eos] for words in doc_words]
    doc_ngrams = [
        make_ngrams([bos] * (order - 1) + doc_tokens, order) for doc_tokens in tokens
    ]
    target_indices = [
        index for index, (_, _, in_target) in enumerate(rows) if in_target
    ]
    vocab_size = len(vocab) + 2

    def compute_loss(index, corpus_indices):
        total_tokens = sum(len(tokens[i]) for i in corpus_indices)
        scale = sum(len(tokens[i]) for i in target_indices) / max(total_tokens, 1)
        training_ngrams = [
            ngram for i in corpus_indices if i != index for ngram in doc_ngrams[i]
        ]
        ngram_counts = Counter(
            ngram[-n:] for ngram in training_ngrams for n in range(1, order + 1)
        )
        context_counts = Counter(
            ngram[-n:-1] for ngram in training_ngrams for n in range(1, order + 1)
        )
        bits = 0
        for ngram in doc_ngrams[index]:
            prob = 1 / vocab_size
            for n in range(1, order + 1):
                prior = vocab_size if n == 1 else prior_weight
                context_count = scale * context_counts[ngram[-n:-1]]
                prob = (scale * ngram_counts[ngram[-n:]] + prior * prob) / (
                    context_count + prior
                )
            bits -= math.log2(prob)
        return bits / len(tokens[index])

    all_indices = range(len(rows))
    return [
        (
            rows[index][0],
            compute_loss(index, target_indices),
            compute_loss(index, all_indices),
        )
        for index in all_indices
    ]
