"""Repetition and tokenizer fertility metrics used by the quality rules."""

import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import apply_arrow_udf
from tripmill.llm.suffixes import rank_windows
from tripmill.llm.units import WordSequences
from tripmill.llm.vocabularies import BroadcastVocabulary

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
NO_SCRIPT = "NONE"
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

_CHUNK_BYTES = 2**21
_WORD_CACHE_SIZE = 2**18
_METRICS_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " script string, chars_per_token double, fallback_share double, token_entropy double"
)


def compute_text_metrics(
    text_col: str, vocabularies: Sequence[BroadcastVocabulary]
) -> Column:
    """Return a struct of text metrics, with ``FERTILITY_METRICS`` averaged over the vocabularies.

    Words are encoded as if preceded by a space, so layout does not affect tokenization. Entropy
    is in bits. All three fertility metrics are 0 for a text with no words.
    """

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [
            _CachingWordEncoder(broadcast_vocab) for broadcast_vocab in vocabularies
        ]
        return (
            _compute_batch_metrics(texts, encoders)
            for texts in arrays.split_batches(batches, _CHUNK_BYTES)
        )

    valid_text = F.make_valid_utf8(F.coalesce(text_col, F.lit("")))
    return apply_arrow_udf(compute_metrics, _METRICS_TYPE, valid_text.cast("binary"))


class _CachingWordEncoder:
    """Word encoder that caches the first words it sees, since frequent words tend to appear early."""

    def __init__(self, broadcast_vocab: BroadcastVocabulary):
        self.vocabulary = broadcast_vocab.open()
        self._known = {}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words and return the flattened token ids and per-word offsets."""
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, tokens in enumerate(encoded) if tokens is None]
        for index, tokens in zip(
            cache_misses, self.vocabulary.encode_words([words[i] for i in cache_misses])
        ):
            encoded[index] = array("i", tokens).tobytes()
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update((words[index], encoded[index]) for index in cache_misses)
        data, offsets = arrays.to_byte_buffer(pa.array(encoded, pa.binary()))
        return data.view(np.int32), offsets // 4


def _compute_batch_metrics(
    texts: pa.Array, encoders: list[_CachingWordEncoder]
) -> pa.Array:
    words = WordSequences(texts)
    word_ids, unique_words = words.numbered()
    unique_words = unique_words.cast(pa.string())
    word_counts = np.diff(words.bounds)
    doc_indices = arrays.segment_ids(word_counts)
    word_lengths = pc.utf8_length(unique_words).to_numpy()[word_ids]
    word_chars = arrays.segment_sums(word_lengths, words.bounds)

    word_strings = unique_words.to_numpy(zero_copy_only=False).tolist()
    fertility = [
        _compute_fertility(encoder, word_strings, word_ids, doc_indices, word_chars)
        for encoder in encoders
    ]
    raw_texts = texts.to_pylist()
    return arrays.to_struct_array(
        n_words=word_counts,
        word_chars=word_chars,
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in raw_texts]),
        n_repeat_words=_count_repeated_words(word_ids, doc_indices, words.bounds),
        script=_detect_dominant_scripts(
            unique_words, word_ids, doc_indices, word_lengths, len(texts)
        ),
        **dict(zip(FERTILITY_METRICS, np.mean(fertility, axis=0))),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    word_ids: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the words in each text covered by a window that repeats within that text."""
    starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    )
    ranks = rank_windows(word_ids + 1, REPEAT_WINDOW)
    starts = starts[np.bincount(ranks)[ranks[starts]] > 1]
    keys = doc_indices[starts] << 32 | ranks[starts]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = starts[counts[inverse] > 1]
    return arrays.segment_sums(
        arrays.coverage_mask(starts, starts + REPEAT_WINDOW, len(word_ids)), offsets
    )


def _detect_dominant_scripts(
    unique_words: pa.Array,
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    word_lengths: np.ndarray,
    n_docs: int,
) -> pa.Array:
    """Return each text's dominant script by character count, classifying words by first character."""
    first_chars = pc.utf8_slice_codeunits(unique_words, 0, 1).dictionary_encode()
    scripts = [
        unicodedata.name(char, NO_SCRIPT).split()[0] if char.isalpha() else NO_SCRIPT
        for char in first_chars.dictionary.to_pylist()
    ]
    script_names = [NO_SCRIPT, *sorted(set(scripts) - {NO_SCRIPT})]
    script_ids = np.array([script_names.index(name) for name in scripts], int)[
        first_chars.indices.to_numpy()
    ]
    char_counts = np.bincount(
        doc_indices * len(script_names) + script_ids[word_ids],
        word_lengths,
        n_docs * len(script_names),
    )
    char_counts = char_counts.reshape(n_docs, len(script_names))
    char_counts[:, 0] = 0
    return pa.array(script_names).take(char_counts.argmax(axis=1))


def _compute_fertility(
    encoder: _CachingWordEncoder,
    unique_words: list[str],
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    word_chars: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, offsets = encoder.encode(unique_words)
    is_fallback = encoder.vocabulary.is_fallback
    tokens_per_word = np.diff(offsets)[word_ids]
    keys = np.repeat(doc_indices * len(is_fallback), tokens_per_word)
    keys += tokens[arrays.concat_ranges(offsets[word_ids], tokens_per_word)]
    keys = np.sort(keys.astype(np.min_scalar_type(len(word_chars) * len(is_fallback))))
    run_offsets = arrays.run_offsets(keys)
    run_doc_indices, token_ids = np.divmod(
        keys[run_offsets[:-1]].astype(np.int64), len(is_fallback)
    )
    counts = np.diff(run_offsets)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(run_doc_indices, values, len(word_chars))

    n_tokens = np.maximum(sum_by_document(counts), 1)
    entropy = np.log2(n_tokens) - sum_by_document(counts * np.log2(counts)) / n_tokens
    return (
        word_chars / n_tokens,
        sum_by_document(counts * is_fallback[token_ids]) / n_tokens,
        entropy,
    )
