"""Obfuscation-resistant toxicity scoring with a subsequence-kernel SVM.

A sentence's score is the maximum over its words, so the model is trained as a multiple-instance
SVM (Andrews et al., NIPS 2002): every word of a clean sentence must score low, and one witness
word of a toxic sentence must score high. Labels may be sentence-level or document-level. In a
toxic document, only the highest-scoring sentences inherit the label. Counts are pooled over words
that share a character n-gram, so an insult with many inflections is found even if each is rare.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.llm.arrays import (
    sizes_to_offsets,
    expand_group_indices,
    list_array,
    run_start_mask,
    split_words,
)
from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns
from pulsekeep.llm.kernel_svm import KernelSvm, fit_kernel_svm, fit_logistic
from pulsekeep.llm.labelled import (
    DEFAULT_SAMPLE_ROWS,
    collect_examples,
    sample_labelled_docs,
)
from pulsekeep.llm.string_kernel import split_into_chunks
from pulsekeep.primitives.joins import lookup
from pulsekeep.workspace import checkpoint, checkpoint_and_measure

_MIN_SPACED_LETTERS = 3
_STEM_CHARACTERS = 5
_MIN_TOXIC_DOC_FREQ = 2
_MIN_RELATIVE_SUSPICION = 0.5
_MINING_PASSES = 3
_CLEAN_WORDS_PER_PASS = 2_000
_MISCLASSIFICATION_COST = 5.0
_TOP_K_WORDS = 3
_POOLED_FEATURES = ["peak_margin", "toxic_mass", "toxic_density"]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and the calibration weights that map a text's pooled margins to log odds."""

    svm: KernelSvm
    calibration: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = DEFAULT_SAMPLE_ROWS,
    max_witnesses: int = 4_000,
    max_clean_words: int = 200_000,
    landmarks: int = 512,
) -> ToxicityModel | None:
    """Fit a model that predicts `labels.toxic`, using at most `max_examples` texts.

    Sentence splitting and word counting run on the cluster. The SVM is then fitted on the sample's
    most frequent `max_witnesses` witness words and `max_clean_words` clean words. Returns None
    unless some texts are clean and some n-gram occurs at least twice, and mostly, in toxic texts.
    """
    sample = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "toxic", max_examples
    )
    sample = checkpoint(sample)
    examples = _with_text_batch_columns(
        sample, _split_sentences, "sentences array<array<string>>"
    )
    doc_freqs, totals = checkpoint_and_measure(
        _count_doc_frequencies(examples), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return None
    candidates = _score_candidate_words(
        doc_freqs, totals["toxic"] / (totals["toxic"] + totals["clean"])
    )
    witness_counts = checkpoint(_count_witness_words(examples, candidates))
    clean_counts = doc_freqs.filter(F.col("clean") > 0).join(
        witness_counts, "word", "anti"
    )
    witnesses = _collect_most_common(witness_counts, max_witnesses)
    clean_words = _collect_most_common(
        clean_counts.withColumn("count", F.col("clean")), max_clean_words
    )
    if not len(witnesses) or not len(clean_words):
        return None
    svm = _fit_svm(witnesses, clean_words, landmarks)
    features, is_toxic = collect_examples(
        _with_pooled_features(sample, svm), _POOLED_FEATURES, max_examples
    )
    return ToxicityModel(svm, tuple(fit_logistic(features, is_toxic).tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`, 1 if score >= `threshold`.

    Scoring is row-wise, reads only the text and needs no shuffle, so ids may be null or duplicated.
    Null and empty texts score as clean, and all scores are 0 if `model` is None. Existing `score`
    and `predicted` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        features = np.column_stack(
            [*_pool_margins(texts, model.svm).values(), np.ones(len(texts))]
        )
        return {
            "score": np.round((1 + np.tanh(features @ model.calibration / 2)) / 2, 9)
        }

    if model is None:
        scored = docs.withColumn("score", F.lit(0.0))
    else:
        scored = _with_text_batch_columns(docs, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _with_text_batch_columns(
    docs: DataFrame, batch_fn: Callable[..., ColumnBatch], schema: str
) -> DataFrame:
    return with_batch_columns(
        docs, [F.make_valid_utf8(F.col("text").cast("string"))], batch_fn, schema
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the token vocabulary and each occurrence's token id, text index and sentence id.

    Words are lowercased and stripped to letters and digits, which normalizes `i.d.i.o.t`. Runs of
    single letters are joined, which normalizes `i d i o t`. Long words are split into chunks.
    """
    words = split_words(texts)
    word_ids, raw_vocab = words.encode()
    raw_vocab = raw_vocab.cast(pa.large_string())
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocab), r"[^\pL\pM\pN]+", ""
    )
    ends_sentence = pc.match_substring_regex(raw_vocab, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[word_ids]
    sentence_ids = np.cumsum(run_start_mask(words.owner) | np.roll(ends_sentence, 1))

    is_single_char = (pc.utf8_length(normalized).to_numpy() == 1)[word_ids]
    run_ids = np.cumsum(run_start_mask(is_single_char) | run_start_mask(words.owner))
    is_spaced = is_single_char & (np.bincount(run_ids)[run_ids] >= _MIN_SPACED_LETTERS)
    is_run_start = is_spaced & run_start_mask(run_ids)
    letters = list_array(
        normalized.take(word_ids[is_spaced]),
        np.bincount(run_ids)[run_ids[is_run_start]],
    )
    joined = pc.binary_join(letters, pa.scalar("", normalized.type))
    word_ids = np.where(
        is_run_start, len(normalized) + np.cumsum(is_run_start) - 1, word_ids
    )

    vocab, chunk_counts = split_into_chunks(pa.concat_arrays([normalized, joined]))
    word_idx, chunk_idx = expand_group_indices(
        np.where(is_spaced & ~is_run_start, 0, chunk_counts[word_ids])
    )
    return (
        vocab,
        sizes_to_offsets(chunk_counts)[word_ids[word_idx]] + chunk_idx,
        words.owner[word_idx],
        sentence_ids[word_idx],
    )


def _split_sentences(texts: pa.Array) -> ColumnBatch:
    vocab, token_ids, text_idx, sentence_ids = _tokenize(texts)
    sentence_starts = np.flatnonzero(run_start_mask(sentence_ids))
    sentences = list_array(
        vocab.take(token_ids), np.diff(sentence_starts, append=len(token_ids))
    )
    return {
        "sentences": list_array(
            sentences, np.bincount(text_idx[sentence_starts], minlength=len(texts))
        )
    }


def _count_doc_frequencies(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts that contain each word."""
    word = F.explode(F.array_distinct(F.flatten("sentences"))).alias("word")
    return (
        examples.select("label", word)
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )


def _subword_ngrams(word: Column) -> Column:
    """Pad the word with a space on each side and return it with its distinct character n-grams."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(padded) - _STEM_CHARACTERS + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.substring(padded, start, _STEM_CHARACTERS)
    )
    return F.array_distinct(F.array_append(ngrams, padded))


def _score_candidate_words(doc_freqs: DataFrame, toxic_base_rate: float) -> DataFrame:
    """Return words with an n-gram found mostly in toxic texts, with their maximum `suspicion`.

    `suspicion` is the log-likelihood ratio (Dunning, 1993) of an n-gram's share of toxic
    occurrences against `toxic_base_rate`, the share over all words.
    """
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, base_rate: float) -> Column:
        expected = base_rate * (toxic + clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    llr = llr_term(toxic, toxic_base_rate) + llr_term(clean, 1 - toxic_base_rate)
    word_ngrams = doc_freqs.withColumn(
        "stem", F.explode(_subword_ngrams(F.col("word")))
    )
    candidate_ngrams = (
        word_ngrams.groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic >= _MIN_TOXIC_DOC_FREQ) & (toxic > 2 * clean))
        .select("stem", llr.alias("suspicion"))
    )
    scored = lookup(word_ngrams.filter(toxic > 0), candidate_ngrams, ["stem"])
    return scored.groupBy("word").agg(F.max("suspicion").alias("suspicion"))


def _count_witness_words(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the toxic texts in which each word is a witness (a sentence's top-scoring word).

    Sentences that score far below their text's maximum are skipped, as they do not explain the label.
    """
    words = (
        examples.filter("label")
        .select("doc_id", F.posexplode("sentences").alias("sentence", "words"))
        .select("doc_id", "sentence", F.explode("words").alias("word"))
    )
    return (
        lookup(words, candidates, ["word"])
        .groupBy("doc_id", "sentence")
        .agg(F.max(F.struct("suspicion", "word")).alias("witness"))
        .select("doc_id", "witness.*")
        .distinct()
        .withColumn("worst", F.max("suspicion").over(Window.partitionBy("doc_id")))
        .filter(F.col("suspicion") >= _MIN_RELATIVE_SUSPICION * F.col("worst"))
        .groupBy("word")
        .count()
    )


def _collect_most_common(word_counts: DataFrame, limit: int) -> pa.Table:
    return (
        word_counts.select("word", "count")
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _fit_svm(witnesses: pa.Table, clean_words: pa.Table, landmarks: int) -> KernelSvm:
    """Fit the SVM with hard negative mining, starting from the most frequent clean words.

    Up to half of the landmarks are witnesses; the rest are the hardest negatives found so far.
    """
    examples = pa.concat_tables([witnesses, clean_words])
    words = examples["word"].combine_chunks()
    costs = _MISCLASSIFICATION_COST * np.log1p(examples["count"].to_numpy())
    toxic_idx, clean_idx = np.split(np.arange(len(words)), [len(witnesses)])
    train_idx = toxic_idx
    hard_negative_idx = clean_idx
    max_margins = np.full(len(words), -np.inf)
    for _ in range(_MINING_PASSES):
        train_idx = np.union1d(train_idx, hard_negative_idx[:_CLEAN_WORDS_PER_PASS])
        landmark_idx = np.concatenate([toxic_idx[: landmarks // 2], hard_negative_idx])[
            :landmarks
        ]
        is_positive = train_idx < len(toxic_idx)
        svm = fit_kernel_svm(
            words.take(train_idx),
            is_positive,
            costs[train_idx],
            words.take(landmark_idx),
        )
        max_margins = np.maximum(max_margins, svm.margins(words))
        hard_negative_idx = clean_idx[
            np.argsort(-max_margins[clean_idx], kind="stable")
        ]
    return svm


def _with_pooled_features(docs: DataFrame, svm: KernelSvm) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in _POOLED_FEATURES)
    return _with_text_batch_columns(docs, partial(_pool_margins, svm=svm), schema)


def _pool_margins(texts: pa.Array, svm: KernelSvm) -> dict[str, np.ndarray]:
    """Compute each text's maximum margin and log-scaled toxic word count, total and per 100 words.

    A word's weight rises linearly from 0 at margin 0 to 1 at margin 1. The total is capped so that
    length alone cannot make a text score higher than any labelled example.
    """
    vocab, token_ids, text_idx, _ = _tokenize(texts)
    is_nonempty = pc.binary_length(vocab).to_numpy() > 0
    margins = np.where(is_nonempty, np.clip(svm.margins(vocab), -1, 1), -1)
    peak_margin = np.full(len(texts), -1.0)
    np.maximum.at(peak_margin, text_idx, margins[token_ids])
    mass = np.bincount(text_idx, np.maximum(margins, 0)[token_ids], len(texts))
    density = 100 * mass / np.maximum(np.bincount(text_idx, minlength=len(texts)), 100)
    return dict(
        zip(
            _POOLED_FEATURES,
            (peak_margin, np.log1p(mass.clip(max=_TOP_K_WORDS)), np.log1p(density)),
        )
    )
