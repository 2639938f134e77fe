"""Load published tokeniser vocabularies on the driver and broadcast them to the executors.

Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
"""

import base64
import os
import re
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 2**25

# Pre-tokenisation pattern that GPT-2-style byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern backtracks on whitespace, and the regex engine fails on a million-character run.
_MAX_WHITESPACE_RUN = 500_000


class SentencePieceVocabulary:
    """A SentencePiece model. ``is_fallback`` flags byte-fallback and unknown tokens."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        token_ids = list(range(self._model.vocab_size()))
        self.is_fallback = np.array(
            self._model.is_byte(token_ids)
        ) | self._model.is_unknown(token_ids)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(words, num_threads=1)


class ByteBPEVocabulary:
    """Byte-level BPE merge ranks. ``is_fallback`` flags tokens with incomplete UTF-8 characters."""

    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._model = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.is_fallback = np.zeros(len(self.token_bytes), bool)
        has_partial_char = [
            "\ufffd" in token.decode(errors="replace") for token in ranks
        ]
        self.is_fallback[list(ranks.values())] = has_partial_char

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._model.encode_ordinary(" " + word) for word in words]

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text, splitting it only inside whitespace runs over 500,000 characters."""
        whitespace_runs = (
            re.finditer(r"\s{64,}", text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        split_points = [
            pos
            for run in whitespace_runs
            for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        ]
        parts = (
            text[start:end]
            for start, end in zip([0, *split_points], [*split_points, None])
        )
        encoded = [
            self._model.encode_to_numpy(part, disallowed_special=()) for part in parts
        ]
        return np.concatenate(encoded)


class BroadcastVocabulary:
    """A broadcast ``.model`` or ``.tiktoken`` file from which each task builds its tokeniser."""

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self.kind = {
            ".model": SentencePieceVocabulary,
            ".tiktoken": ByteBPEVocabulary,
        }.get(file.suffix)
        if self.kind is None:
            raise ValueError(f"{file} is neither a .model nor a .tiktoken file")
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
        self._content = spark.sparkContext.broadcast(file.read_bytes())

    def open(self) -> SentencePieceVocabulary | ByteBPEVocabulary:
        return self.kind(self._content.value)
