"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive windows that the network processes in batches, so one long text
vectorizes as well as many short ones. Every byte is classified, and a document's probabilities are
the mean over its letter bytes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from starmill.llm import gru
from starmill.llm.arrays import parent_indices
from starmill.llm.corpus import balanced_sample
from starmill.llm.frames import with_kernel_columns, with_struct_fields

UNDETERMINED = "und"

_WINDOW_BYTES = 96
_WINDOWS_PER_EXAMPLE = 4

# Sized so that a batch's hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """A network and its languages in class order. The network is None if there are no languages."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return mean-pooled probabilities by text and language; zero for texts without letters."""
        windows, text_indices = _split_into_windows(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            batch = np.ascontiguousarray(windows[:, batch_slice])
            byte_probs = self.network.label(batch) * _letter_mask(batch)[:, None]
            np.add.at(pooled, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def fit_languages(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using backpropagation through time.

    Training samples at most ``max_examples`` documents, balanced across languages, and takes four
    windows from each at pseudorandom offsets. Rows with a null ``lang`` or without letters are
    ignored. ``units`` is the hidden state size in each direction; increase it and ``steps`` for
    dozens of languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", col("text").cast("binary").alias("utf8"), xxhash64("text").alias("hash")
    )
    # Some windows run past the end of the text, just as a text's last window does at inference.
    window_hashes = (F.hash("hash", lit(i)) for i in range(_WINDOWS_PER_EXAMPLE))
    starts = (pmod(window_hash, length("utf8")) for window_hash in window_hashes)
    excerpts = [substring("utf8", start + 1, _WINDOW_BYTES) for start in starts]
    examples = labelled.select("lang", array(excerpts).alias("excerpts"))
    # Unlike ``collect``, ``toArrow`` merges the partitions' top rows before any reach the driver.
    sample = balanced_sample(examples, "lang", max_examples).toArrow().to_pydict()
    languages = tuple(sorted(set(sample["lang"])))
    if not languages:
        return LanguageModel((), None)

    language_ids = {language: i for i, language in enumerate(languages)}
    labels = np.repeat(
        [language_ids[language] for language in sample["lang"]], _WINDOWS_PER_EXAMPLE
    )
    windows, _ = _split_into_windows(
        [excerpt for row in sample["excerpts"] for excerpt in row]
    )
    network = gru.train(windows, labels, _letter_mask(windows), units, steps, seed)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties go to the language that sorts first.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, undetermined)

    def predict(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        probs = model.probabilities(texts)
        return [
            model.languages[language_id] for language_id in probs.argmax(axis=1)
        ], probs.max(axis=1)

    scored_docs = with_kernel_columns(docs, predict, "lang_pred string, score double")
    prediction = struct("lang_pred", "score")
    return with_struct_fields(
        scored_docs, when(_has_letter(), prediction).otherwise(undetermined)
    )


def is_identified(min_score: float = 0.5) -> Column:
    """Return whether ``identify_languages`` found a language scoring at least ``min_score``."""
    return (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded windows as array columns, and each window's text index."""
    counts = [-(-len(text) // _WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * _WINDOW_BYTES) for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded.lower(), np.uint8).reshape(
        -1, _WINDOW_BYTES
    ).T, parent_indices(counts)


def _letter_mask(windows: np.ndarray) -> np.ndarray:
    """Return a mask that is 1 for a-z and non-ASCII bytes, and 0 otherwise."""
    return (((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 0x7F)).astype(
        np.float32
    )
