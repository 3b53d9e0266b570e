"""Exact token counting that encodes only a small fraction of the text.

A BPE tokenizer never merges across the space that begins a word, so a text's token count is the sum over
its pre-tokens (the substrings between such spaces). A few thousand pre-tokens make up most of a corpus,
and their token counts are broadcast in a compact hash table. Any other pre-token is encoded on demand
and cached on the worker. Counting takes a single pass over the documents, with no shuffle.
"""

import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from tillwork.functions.text import WHITE_SPACE
from tillwork.llm.pieces import TokenizedTexts, split_before_spaces
from tillwork.llm.rows import text_bytes
from tillwork.llm.workers import prepare_workers, resolve_tokenizer_path
from tillwork.operators.skew import estimated_bytes

# Longer pre-tokens rarely repeat, so neither cache tier stores them. This also bounds each tier's size in bytes.
_MAX_CACHED_LENGTH = 64
_MAX_CACHE_ENTRIES = 500_000


class SentencePieceBpe:
    """A SentencePiece model that applies no normalisation other than prepending a space."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if self._model.normalize(" Ａ  b\t") != "▁▁Ａ▁▁b\t" or any(
            re.search("[^▁]▁", piece) for piece in pieces
        ):
            raise ValueError(
                "this model normalises text or merges across words, so words can't be counted apart"
            )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into pre-tokens that each begin with a space."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        return split_before_spaces(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed), " ▁"
        )

    def lengths(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count tokens per pre-token. The model re-adds the leading space stripped here, except on empty input."""
        return [
            len(ids) or 1
            for ids in self._model.encode(
                [piece[1:] for piece in pre_tokens], num_threads=1
            )
        ]


class ByteLevelBpe:
    """A byte-level tokenizer from the `tokenizers` library, without a normaliser."""

    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(model_bytes)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        spans_words = any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or spans_words
        ):
            raise ValueError(
                "only plain byte-level tokenizers are known to count words apart"
            )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into pre-tokens, keeping runs of whitespace intact."""
        return split_before_spaces(texts, WHITE_SPACE)

    def lengths(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count tokens per pre-token. Special tokens in the text get the library's default handling."""
        texts = (piece.decode(errors="replace") for piece in pre_tokens)
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]


class LengthTable(NamedTuple):
    """An open-addressing table keyed by 64-bit pre-token hash, at most half full. Length 0 marks an empty slot."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: Sequence[bytes], lengths: Sequence[int]) -> "LengthTable":
        """Build a table from distinct pre-tokens and their token counts, which must be between 1 and 255."""
        size = 2 * len(pre_tokens) + 1
        table = cls(np.zeros(size, np.uint64), np.zeros(size, np.uint8))
        for hash_value, length in zip(map(xxh3_64_intdigest, pre_tokens), lengths):
            slot = hash_value % size
            while table.lengths[slot]:
                slot = (slot + 1) % size
            table.hashes[slot], table.lengths[slot] = hash_value, length
        return table

    def get(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        hashes = np.fromiter(map(xxh3_64_intdigest, pre_tokens), np.uint64)
        lengths = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        slots = hashes % len(self.hashes)
        while len(pending):
            matches = self.hashes[slots] == hashes[pending]
            lengths[pending[matches]] = self.lengths[slots[matches]]
            collisions = ~matches & (self.lengths[slots] > 0)
            pending = pending[collisions]
            slots = (slots[collisions] + 1) % len(self.hashes)
        return lengths


class _TwoTierCache:
    """A lookup table with a fallback cache. Workers reuse broadcast values, so the cache persists across tasks."""

    def __init__(
        self, tokenizer: SentencePieceBpe | ByteLevelBpe, frequent: LengthTable
    ):
        self._tokenizer = tokenizer
        self._frequent = frequent
        self._cache: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        tokenized = self._tokenizer.split(texts)
        pre_tokens = tokenized.terms.to_numpy(zero_copy_only=False)
        lengths = self._frequent.get(pre_tokens)
        lengths[lengths == 0] = [
            self._cache.get(piece, 0) for piece in pre_tokens[lengths == 0]
        ]
        if misses := pre_tokens[lengths == 0].tolist():
            lengths[lengths == 0] = miss_lengths = self._tokenizer.lengths(misses)
            if len(self._cache) > _MAX_CACHE_ENTRIES:
                self._cache.clear()
            self._cache.update(
                entry
                for entry in zip(misses, miss_lengths)
                if len(entry[0]) <= _MAX_CACHED_LENGTH
            )
        return tokenized.totals(lengths[tokenized.codes]).astype(np.int64)


class TokenCounter(NamedTuple):
    """A tokenizer with a broadcast lookup table. Counts are exact for any corpus; the table only affects speed."""

    tiers: Broadcast

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        tokenizer: str,
        table_entries: int = 200_000,
        sample_bytes: int = 16 * 2**20,
    ) -> "TokenCounter":
        """Build a counter whose table holds the most frequent pre-tokens in about `sample_bytes` of `docs`.

        `tokenizer` is a SentencePiece `.model` file or a `tokenizers` `.json` file. Raises ValueError if
        its token counts are not additive over pre-tokens.
        """
        path = resolve_tokenizer_path(tokenizer)
        model = (ByteLevelBpe if path.suffix == ".json" else SentencePieceBpe)(
            path.read_bytes()
        )
        sc = docs.sparkSession.sparkContext
        prepare_workers(docs.sparkSession)
        broadcast_model = sc.broadcast(model)

        def count_repeated_pre_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokenized = broadcast_model.value.split(batch["text"])
                counts = np.bincount(tokenized.codes)
                yield pa.record_batch(
                    {"pre_token": tokenized.terms, "count": counts}
                ).filter(counts > 1)

        sample = docs.sample(
            min(1.0, sample_bytes / max(estimated_bytes(docs), 1)), seed=0
        )
        batch_counts = sample.select(text_bytes().alias("text")).mapInArrow(
            count_repeated_pre_tokens, "pre_token binary, count bigint"
        )
        totals = (
            batch_counts.where(F.length("pre_token") <= _MAX_CACHED_LENGTH)
            .groupBy("pre_token")
            .agg(F.sum("count").alias("n"))
        )
        frequent = (
            totals.orderBy(F.desc("n"), "pre_token")
            .limit(table_entries)
            .toArrow()["pre_token"]
            .to_pylist()
        )
        return cls(
            sc.broadcast(
                _TwoTierCache(model, LengthTable.of(frequent, model.lengths(frequent)))
            )
        )

    def tokens(self) -> Column:
        """Return the token count of the `text` column, excluding BOS and EOS tokens; 0 for null or empty text."""
        tiers = self.tiers

        @F.arrow_udf("bigint")
        def tokens(texts: pa.Array) -> pa.Array:
            return pa.array(tiers.value.count(texts))

        return tokens(text_bytes())


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row's full text. Null text is treated as empty."""
    n_bytes = F.length(text_bytes()).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), counter.tokens().alias("n_tokens")
    )
