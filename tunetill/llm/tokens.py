"""Tokenization and token counting with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetill.llm.words import null_to_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern. BPE merges never cross the boundaries between its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN always starts a new pre-token here, so each segment can be counted independently.
_WORD_START_PATTERN = re.compile(r" (?=\S)")
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40


def token_count(text: Column | str, vocab_path: str | None = None) -> Column:
    """Count the tokens in each text, without truncation. Null text has 0 tokens.

    ``vocab_path`` points to a tiktoken rank file and defaults to ``DEFAULT_VOCABULARY`` in
    ``$TOKENIZER_DIR``. The file is read on the driver and shipped to executors in the UDF closure.
    """
    rank_data = read_ranks(vocab_path)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _WordTokenCache(load_encoding(rank_data))
        for texts in batches:
            yield pa.array([cache.in_text(text.as_py()) for text in texts], pa.int64())

    return count_tokens(F.make_valid_utf8(null_to_empty(text)))


def token_ids(text: Column | str, vocab_path: str | None = None) -> Column:
    """Encode each text as an array of token ids, using the same tokenizer as :func:`token_count`."""
    rank_data = read_ranks(vocab_path)

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoding(rank_data).encode_ordinary
        for texts in batches:
            ids = [np.array(encode(text.as_py()), np.int32) for text in texts]
            yield pa.array(ids, pa.list_(pa.int32()))

    return tokenize(F.make_valid_utf8(null_to_empty(text)))


def read_ranks(vocab_path: str | None = None) -> bytes:
    """Read the rank file at ``vocab_path``, or the default vocabulary if no path is given."""
    return Path(
        vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def load_encoding(rank_data: bytes) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the contents of a rank file."""
    token_rank_pairs = map(bytes.split, rank_data.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class _WordTokenCache(dict):
    """A cache of token counts for space-prefixed words, which avoids re-encoding frequent words."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> int:
        count = len(self._encode(" " + word))
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def in_text(self, text: str) -> int:
        prefix, *words = _WORD_START_PATTERN.split(text)
        return len(self._encode(prefix)) + sum(map(self.__getitem__, words))
