"""Classify document quality with interpretable threshold rules learned from labelled statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    byte_view,
    is_in,
    factorize_rows,
    run_start_mask,
    split_words,
)
from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns
from pulsekeep.llm.columns import text_bytes
from pulsekeep.llm.decision_list import DecisionList, learn_decision_list
from pulsekeep.llm.labelled import (
    DEFAULT_SAMPLE_ROWS,
    collect_examples,
    sample_labelled_docs,
)
from pulsekeep.llm.stop_words import STOP_WORDS

REPEAT_WINDOW_WORDS = 8

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_COUNTED_BYTES = {
    "word_chars": bytes(range(256)).translate(None, WHITESPACE + _UTF8_CONTINUATIONS),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_COUNTS = (
    *_COUNTED_BYTES,
    *(
        "n_words",
        "n_distinct_words",
        "n_stop_words",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
)
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
RULE_STATISTICS = ["n_words", *_RATIOS]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text, and the ratios in `RULE_STATISTICS`.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words in eight-word windows that occur more than once. All values are 0 for texts without words.
    """
    schema = ", ".join(f"{name} bigint" for name in _COUNTS)
    counts_df = with_batch_columns(docs, [text_bytes()], _compute_text_counts, schema)
    return counts_df.withColumns(
        {name: _safe_ratio(*operands) for name, operands in _RATIOS.items()}
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_SAMPLE_ROWS
) -> DecisionList:
    """Learn rules that predict `labels.quality` from at most `max_examples` documents.

    If there are no usable labels, the decision list is empty and keeps every document.
    """
    sample = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "quality", max_examples
    )
    features, is_good = collect_examples(
        with_text_statistics(sample), RULE_STATISTICS, max_examples
    )
    return learn_decision_list(dict(zip(RULE_STATISTICS, features.T)), is_good)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the text statistics, the `base_failed` and `kept` flags, and the matching learned `rule`.

    Null, empty, too short or too repetitive texts fail regardless of the learned rules. Rows are
    evaluated independently and without a shuffle, including those with null or duplicate ids.
    Existing columns with the same name as an output column are replaced.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    return with_text_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(),
            "rule": rules.reason(),
        }
    )


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _compute_text_counts(texts: pa.Array) -> ColumnBatch:
    words = split_words(texts)
    word_ids, vocabulary = words.encode()
    stop_words = pa.array([*STOP_WORDS, *map(str.title, STOP_WORDS)], vocabulary.type)
    is_stop_word = is_in(vocabulary, stop_words)
    return {
        **_count_byte_classes(texts),
        **_count_lines(texts, words),
        "n_words": words.counts,
        "n_distinct_words": _count_distinct(words.owner, word_ids, len(texts)),
        "n_stop_words": words.per_text(is_stop_word[word_ids]),
        "n_repeat_words": words.per_text(_repeated_window_mask(words.owner, word_ids)),
    }


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    bytes_per_text = np.split(data, offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in bytes_per_text])
    return {
        name: histograms[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _COUNTED_BYTES.items()
    }


def _count_lines(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    lines = split_words(texts, b"\n")
    line_ids, _ = lines.encode()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = lines.per_text(has_words)
    n_distinct = _count_distinct(
        lines.owner[has_words], line_ids[has_words], len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_distinct(
    text_indices: np.ndarray, token_ids: np.ndarray, texts: int
) -> np.ndarray:
    composite_keys = np.sort(text_indices << 32 | token_ids)
    return np.bincount(
        composite_keys[run_start_mask(composite_keys)] >> 32, minlength=texts
    )


def _repeated_window_mask(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    offsets = range(REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(text_indices[offsets[-1] :] == text_indices[: -offsets[-1]])
    columns = [
        text_indices[starts].astype(word_ids.dtype),
        *(word_ids[starts + offset] for offset in offsets),
    ]
    window_ids = factorize_rows(np.column_stack(columns))
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    for offset in offsets:
        mask[repeated_starts + offset] = True
    return mask
