"""Evaluate document quality by classifying lines as content or boilerplate.

A linear-chain conditional random field scores each line from its features and the adjacent labels,
and Viterbi decoding finds the best label sequence. A document is kept if it passes two heuristic
rules and enough of its words are in content lines. Evaluation is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from xxhash import xxh64_intdigest

from examsieve.llm.crf import LinearChainCRF
from examsieve.llm.execution import with_row_results
from examsieve.llm.rows import to_utf8_bytes
from examsieve.operators.grouping import summarize
from examsieve.sources.scratch import stage

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_FEATURE_WEIGHTS = {
    "always": 0.5,
    "log_words": 0.7,
    "ends_sentence": 1.0,
    "first_line": -0.3,
    "last_line": -0.3,
    "repeats_earlier_line": -5.0,
    "repeated_word_share": -5.0,
    "symbols_per_word": -12.0,
    "digit_share": -5.0,
    "capital_share": -4.0,
    "punctuation_share": -5.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([*PRIOR_FEATURE_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Training sample limits: the maximum line count and the approximate labelled document count.
TRAINING_LINES = 40_000
TRAINING_DOCUMENTS = 3_000
CHAIN_LINES = 16
# A line in at least this many distinct training documents is boilerplate, whatever their labels.
SHARED_BY = 3

_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = [
    _SYMBOLS,
    *(
        chars.encode()
        for chars in (string.digits, string.ascii_uppercase, string.punctuation)
    ),
]
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"…。！？”')
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, line labels and pass/fail flags computed from each document's full text.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in any repeated trigram). ``boilerplate_lines`` holds the
    0-based indices of the lines that ``model`` labels as boilerplate, and ``content_share`` is the
    fraction of words in the remaining lines. ``base_failed`` and ``kept`` apply the ``rules``.

    Null text is treated as empty, with all metrics 0. Blank lines are not labelled. Each input row
    produces one output row, and result columns overwrite input columns of the same name.
    """

    def compute_metrics(text_bytes: bytes) -> tuple:
        lines = _LineFeatures(text_bytes)
        content_mask = model.viterbi(lines.features)
        n_words = sum(lines.word_counts)
        return (
            n_words,
            len(text_bytes.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
            len(text_bytes) - len(text_bytes.translate(None, _SYMBOLS)),
            len(lines.texts) - len(set(lines.texts)),
            lines.n_repeat_words,
            sum(compress(lines.word_counts, content_mask)) / max(1, n_words),
            [
                line_number
                for line_number, is_content in zip(lines.numbers, content_mask)
                if not is_content
            ],
        )

    fails_base_rules = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    passes_filter = ~fails_base_rules & (
        col("content_share") >= rules.min_content_share
    )
    scored_docs = with_row_results(
        docs, to_utf8_bytes(text), _RESULT_SCHEMA, lambda: compute_metrics
    )
    return scored_docs.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_filter}
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_lines: int = TRAINING_LINES,
    sample_documents: int = TRAINING_DOCUMENTS,
) -> LinearChainCRF:
    """Train the line classifier on a bounded sample of documents with a ``quality`` label of 0 or 1.

    Lines inherit their document's label, except that lines repeated within a document or found in
    at least ``SHARED_BY`` documents are boilerplate. Documents are concatenated and split into
    fixed-length sequences so that the model sees transitions between content and boilerplate.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to
    the lower quality. With few labelled lines the model stays close to ``PRIOR_MODEL``; with none,
    ``PRIOR_MODEL`` is returned.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND int(quality) IN (0, 1)")
    doc_labels = summarize(valid_labels, ["doc_id"], good="min(int(quality)) = 1")
    sampled_labels = doc_labels.where(
        pmod(xxhash64("doc_id"), max(1, doc_labels.count())) < sample_documents
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = summarize(texts, ["text"], good="bool_and(good)").withColumn(
        "lot", xxhash64("text")
    )

    def extract_features(text_bytes: bytes) -> tuple:
        lines = _LineFeatures(text_bytes)
        return (
            list(
                zip(
                    (xxh64_intdigest(line) >> 1 for line in lines.texts), lines.features
                )
            ),
        )

    result_schema = "lines array<struct<hash: long, features: array<double>>>"
    features_df = with_row_results(
        texts, to_utf8_bytes(), result_schema, lambda: extract_features
    )
    lines = stage(
        features_df.selectExpr("lot", "good", "posexplode(lines) AS (at, line)"),
        "lines",
    )
    sample = (
        lines.orderBy("lot", "at")
        .limit(max_lines)
        .select("lot", "good", "line.*")
        .toPandas()
    )
    sample = sample.iloc[: len(sample) - len(sample) % CHAIN_LINES]
    if sample.empty:
        return PRIOR_MODEL
    is_shared = sample.groupby("hash")["lot"].transform("nunique") >= SHARED_BY
    is_content = sample["good"] & ~is_shared & ~sample.duplicated(["lot", "hash"])
    features = np.stack(sample["features"]).reshape(
        -1, CHAIN_LINES, len(PRIOR_FEATURE_WEIGHTS)
    )
    return PRIOR_MODEL.fitted(
        features, is_content.to_numpy(int).reshape(-1, CHAIN_LINES)
    )


class _LineFeatures:
    """The non-blank lines of a text and their ``features`` matrix, with one row per line."""

    def __init__(self, text: bytes) -> None:
        self.numbers = []
        self.texts = []
        self.word_counts = []
        words = []
        for line_number, line in enumerate(text.split(b"\n")):
            if line_words := line.split():
                self.numbers.append(line_number)
                self.texts.append(line)
                self.word_counts.append(len(line_words))
                words += line_words
        repeat_mask = _repeated_trigram_mask(words)
        self.n_repeat_words = repeat_mask.count(1)

        rows, seen, start = [], set(), 0
        for line, word_count in zip(self.texts, self.word_counts):
            line_length, end = len(line), start + word_count
            symbol_count, *class_counts = (
                line_length - len(line.translate(None, chars))
                for chars in _CHARACTER_CLASSES
            )
            rows.append(
                (
                    1.0,
                    math.log1p(word_count),
                    line.rstrip().endswith(_SENTENCE_ENDS),
                    start == 0,
                    end == len(words),
                    line in seen,
                    repeat_mask.count(1, start, end) / word_count,
                    min(1.0, symbol_count / word_count),
                    *(class_count / line_length for class_count in class_counts),
                )
            )
            seen.add(line)
            start = end
        self.features = np.array(rows).reshape(-1, len(PRIOR_FEATURE_WEIGHTS))


def _repeated_trigram_mask(words: list[bytes]) -> bytes:
    """Return one byte per word: 1 if the word is part of a repeated trigram, otherwise 0."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return bytes(len(words))
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.convolve(is_repeated, [True, True, True]).tobytes()
