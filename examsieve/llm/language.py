"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of labelled text. A document is
parsed into the longest phrases that occur in that sample. Each phrase costs the bits needed to
encode its offset, which corrects for different sample sizes. The language with the lowest total
cost is predicted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from itertools import compress
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, explode, length, row_number, xxhash64

from examsieve.llm.execution import with_batch_results, with_row_results
from examsieve.llm.rows import to_utf8_bytes, pack_row
from examsieve.llm.suffix_automaton import PADDING, SuffixAutomaton
from examsieve.operators.grouping import summarize

UNDETERMINED = "und"
# Training limits: each language's sample holds at most SAMPLE_BYTES of passages, drawn from about
# SAMPLE_DOCUMENTS documents. With many languages, samples shrink so the total fits in MODEL_BYTES.
SAMPLE_BYTES = 1 << 16
SAMPLE_DOCUMENTS = 500
MODEL_BYTES = 1 << 22
PASSAGE_BYTES = 256
# The full text is split into segments of this length for vectorised parsing. Phrases cannot cross
# segment boundaries.
STRETCH_BYTES = 512
MIN_SCORE = 0.9

_LETTER = r"\p{L}"
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


class LanguageModel:
    """Language classifier trained on only the ``text`` and ``lang`` columns of ``labelled_docs``.

    Rows with a null ``lang`` or no letters are ignored. Sampling is based on text hashes, so it is
    independent of ids and partitioning, and duplicate texts add nothing to the sample.
    """

    def __init__(
        self,
        labelled_docs: DataFrame,
        sample_bytes: int = SAMPLE_BYTES,
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> None:
        automata_df = with_row_results(
            _sample_by_language(labelled_docs, sample_bytes, sample_documents),
            col("sample"),
            ", ".join(f"{name} array<int>" for name in SuffixAutomaton._fields),
            lambda: lambda sample: tuple(SuffixAutomaton.of(sample)),
        )
        table = (
            automata_df.withColumn("sample", length("sample")).toArrow().sort_by("lang")
        )
        self.languages: list[str] = table["lang"].to_pylist()
        # A phrase is encoded as an offset into the sample, or as a literal for an unseen byte.
        self._phrase_bits = [
            math.log2(size + 256) for size in table["sample"].to_pylist()
        ]
        edges = zip(*(table[name] for name in SuffixAutomaton._fields))
        self._edges = labelled_docs.sparkSession.sparkContext.broadcast(
            [[array.values.to_numpy() for array in arrays] for arrays in edges]
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` and its ``bits_per_byte`` cost.

        The score is the prediction's probability (0 to 1), normalised over all languages plus an
        unknown-language baseline. Ties go to the first language in code point order. Null texts
        and texts with no letters get ``und`` and score 0, as do all texts if the model is empty.

        Returns one row per input row. Texts are never truncated, and output columns overwrite
        input columns of the same name.
        """
        languages = self.languages
        phrase_bits = self._phrase_bits
        edges = self._edges

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
            automata = [SuffixAutomaton(*arrays) for arrays in edges.value]
            for batch in batches:
                texts = [normalise_text(raw_text) for raw_text in batch.to_pylist()]
                bit_costs = count_phrases(texts, automata) * phrase_bits
                yield _verdicts(bit_costs, np.array([len(t) for t in texts]), languages)

        result_schema = "lang_pred string, score double, bits_per_byte double"
        return with_batch_results(
            docs, to_utf8_bytes(text), result_schema, predict_batches
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter ``docs`` to rows identified as a ``wanted`` language with at least ``min_score``.

        ``wanted`` defaults to all trained languages. In that case, a model with no languages has
        no basis for rejecting a text, so it keeps every row that contains a letter.
        """
        if wanted is None and not self.languages:
            return docs.filter(col("text").rlike(_LETTER))
        predictions = self.identify(docs.select(pack_row()), "row.text")
        is_wanted = col("lang_pred").isin(
            list(self.languages if wanted is None else wanted)
        )
        return predictions.filter(is_wanted & (col("score") >= min_score)).select(
            "row.*"
        )


def normalise_text(text: bytes) -> bytes:
    """Lowercase the text, split on non-letter ASCII, and put a single space around each word.

    Returns empty bytes if the text has no letters. Consecutive repeats of a word are collapsed so
    that its spelling does not outweigh the rest of the text.
    """
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return b""
    words = decoded.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    return b" ".join([b"", *compress(words, map(ne, words, [b"", *words])), b""])


def count_phrases(
    texts: Sequence[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton."""
    segment_counts = [-(-len(text) // STRETCH_BYTES) for text in texts]
    padded = (
        t.ljust(n * STRETCH_BYTES, bytes([PADDING]))
        for t, n in zip(texts, segment_counts)
    )
    columns = (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, STRETCH_BYTES).T.copy()
    )
    text_indices = np.arange(len(texts)).repeat(segment_counts)
    counts = np.zeros((len(texts), len(automata)))
    for i, automaton in enumerate(automata):
        counts[:, i] = np.bincount(
            text_indices, automaton.count_phrases(columns), len(texts)
        )
    return counts


def _verdicts(
    bit_costs: np.ndarray, text_lengths: np.ndarray, languages: Sequence[str]
) -> pa.StructArray:
    has_prediction = (text_lengths > 0) & bool(languages)
    candidate_costs = np.column_stack([bit_costs, 8.0 * text_lengths])
    likelihoods = np.exp2(candidate_costs.min(axis=1, keepdims=True) - candidate_costs)
    lang_indices = np.where(
        has_prediction, bit_costs.argmin(axis=1) if languages else 0, len(languages)
    )
    best_index = np.arange(len(text_lengths)), lang_indices
    return pa.StructArray.from_arrays(
        [
            pa.array([*languages, UNDETERMINED]).take(lang_indices),
            pa.array(
                has_prediction * likelihoods[best_index] / likelihoods.sum(axis=1)
            ),
            pa.array(
                candidate_costs[best_index] / np.maximum(text_lengths, 1),
                mask=~has_prediction,
            ),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


def _sample_by_language(
    labelled_docs: DataFrame, sample_bytes: int, sample_documents: int
) -> DataFrame:
    """Build one normalised ``sample`` per ``lang``, downsampling documents before the shuffle."""
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).selectExpr(
        "string(lang) AS lang", "text", "xxhash64(text) / pow(2, 64) + 0.5 AS lot"
    )
    max_languages = MODEL_BYTES // PASSAGE_BYTES
    rates = summarize(
        valid_docs,
        ["lang"],
        rate=f"greatest({sample_documents:d} / count(*), min(lot))",
    )
    rates = rates.limit(max_languages + 1).toArrow()
    if len(rates) > max_languages:
        raise ValueError(
            f"The lang column has more than {max_languages} different values."
        )
    passages_per_lang = max(
        1, min(sample_bytes, MODEL_BYTES // max(1, len(rates))) // PASSAGE_BYTES
    )

    sampled_docs = valid_docs.join(
        broadcast(labelled_docs.sparkSession.createDataFrame(rates)), "lang"
    )
    sampled_docs = sampled_docs.filter("lot <= rate").select("lang", "text").distinct()
    split_docs = with_row_results(
        sampled_docs, to_utf8_bytes(), "passages array<binary>", lambda: _split_passages
    )
    passages = split_docs.select("lang", explode("passages").alias("passage"))
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    ranked_passages = passages.withColumn("place", row_number().over(lang_window))
    sampled_passages = ranked_passages.filter(col("place") <= passages_per_lang)
    concat_expr = "aggregate(sort_array(collect_set(passage)), X'', (text, more) -> concat(text, more))"
    return summarize(sampled_passages, ["lang"], sample=concat_expr)


def _split_passages(text: bytes) -> tuple[list[bytes]]:
    normalised = normalise_text(text)
    return (
        [
            normalised[i : i + PASSAGE_BYTES]
            for i in range(0, len(normalised), PASSAGE_BYTES)
        ],
    )
