"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each row is a segment: a few megabytes of documents with their
own term dictionary and a sorted posting list of positions per term. As a result, building the index needs
no shuffle, posting lists stay short even for the most frequent words, and segments are searched independently.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwork.llm.pieces import concat_ranges, split_words
from tillwork.llm.rows import KEY_TYPE, row_key, text_bytes
from tillwork.llm.workers import prepare_workers
from tillwork.runtime import materialise

# `keys` and `sizes` have one entry per document. Positions are word offsets from the start of the segment.
# `positions` concatenates the posting lists in `terms` order, and `frequencies` holds their lengths.
SEGMENT_SCHEMA = f"""keys array<{KEY_TYPE}>, sizes array<bigint>,
    terms array<binary>, frequencies array<int>, positions array<int>"""

# Use small row groups because rows are large, and delta encoding because positions are ascending.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

_CANDIDATE_BATCH_SIZE = 1_000_000
_NO_TERM = -1


def build_index(docs: DataFrame) -> DataFrame:
    """Build and materialise an index of all words, as tokenized by `pieces.split_words`. Null texts have no words.

    To reuse the index for later benchmarks, write it to any location with `PARQUET_OPTIONS`.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(row_key(), text_bytes().alias("text"))
    return materialise(
        texts.mapInArrow(lambda batches: map(build_segment, batches), SEGMENT_SCHEMA),
        PARQUET_OPTIONS,
    )


def build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Index a batch of (key, text) rows into a single `SEGMENT_SCHEMA` row."""
    tokenized = split_words(batch["text"])
    postings = np.sort(
        tokenized.codes.astype(np.int64) << 32 | np.arange(len(tokenized.codes))
    )
    columns = {
        "keys": batch["key"],
        "sizes": pa.array(tokenized.sizes),
        "terms": tokenized.terms,
        "frequencies": pa.array(np.bincount(tokenized.codes), pa.int32()),
        "positions": pa.array(postings.astype(np.int32)),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(col)], col)
            for name, col in columns.items()
        }
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return (key, n_words) for each indexed row, without reading the posting lists."""
    return index.selectExpr("inline(arrays_zip(keys, sizes))").toDF("key", "n_words")


class Phrases(NamedTuple):
    """Sliding word windows of the query items. Each row of `windows` holds indices into `terms`, padded if short."""

    item_ids: pa.Array
    terms: pa.Array
    windows: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> "Phrases":
        """Extract each text's distinct `window_words`-word windows. Shorter texts yield one, or none if wordless."""
        tokenized = split_words(texts)
        window_counts = np.maximum(
            tokenized.sizes - window_words + 1, tokenized.sizes > 0
        )
        items = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)
        offsets = concat_ranges(tokenized.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        windows = np.where(
            offsets < tokenized.bounds[items + 1, None],
            tokenized.codes.take(offsets, mode="clip"),
            _NO_TERM,
        )
        distinct = np.unique(np.column_stack([items, windows]), axis=0)
        return cls(item_ids, tokenized.terms, distinct[:, 1:], distinct[:, 0])


def search_segment(
    segment: pa.StructScalar, phrases: Phrases, slop: int
) -> pa.RecordBatch:
    """Return (key, item_id, start, end) for each span of words covered by matches of an item's windows.

    A match contains the window's words in order, with at most `slop` other words between them in total.
    """
    keys, sizes, terms, frequencies, positions = (
        field.values for field in segment.values()
    )
    doc_offsets = np.append(0, np.cumsum(sizes.to_numpy()))
    postings = _Postings(
        pc.index_in(phrases.terms, terms.cast(pa.binary())), frequencies, positions
    )

    # Encode matches as ranges on a single axis, with gaps so that they never merge across items or documents.
    starts = ends = np.empty(0, np.int64)
    for window_ids, first, last in postings.occurrences(phrases.windows, slop):
        rows = np.searchsorted(doc_offsets, first, side="right") - 1
        same_doc = last < doc_offsets[rows + 1]
        base = ((phrases.items[window_ids].astype(np.int64) << 32) + rows)[same_doc]
        starts, ends = _merge_ranges(
            np.append(starts, base + first[same_doc]),
            np.append(ends, base + last[same_doc] + 1),
        )
    items, shifted_starts = np.divmod(starts, 2**32)
    rows = (
        np.searchsorted(
            doc_offsets + np.arange(len(doc_offsets)), shifted_starts, side="right"
        )
        - 1
    )
    start = shifted_starts - rows - doc_offsets[rows]
    columns = [
        keys.take(rows),
        phrases.item_ids.take(items),
        start,
        start + ends - starts,
    ]
    return pa.record_batch(columns, ["key", "item_id", "start", "end"])


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)


class _Postings:
    """A segment's posting lists for the query terms, stored as one sorted array of (term, position)."""

    def __init__(self, entries: pa.Array, frequencies: pa.Array, positions: pa.Array):
        # Terms missing from the segment map to an empty posting list appended at the end.
        entries = entries.fill_null(len(frequencies)).to_numpy()
        all_lengths = np.append(frequencies.to_numpy(), 0)
        self._lengths = all_lengths[entries]
        self._starts = np.cumsum(self._lengths) - self._lengths
        selected = positions.to_numpy()[
            concat_ranges(
                (np.cumsum(all_lengths) - all_lengths)[entries], self._lengths
            )
        ]
        self._pairs = np.append(
            np.repeat(np.arange(len(entries)) << 32, self._lengths) + selected, 2**62
        )

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches in bounded batches of (window index, first word position, last word position)."""
        lengths = np.where(windows == _NO_TERM, 2**31, self._lengths[windows])
        candidates = np.flatnonzero(lengths.min(axis=1) > 0)
        rarity_order = np.argsort(lengths[candidates], axis=1)
        batch_ids = (
            np.cumsum(lengths[candidates, rarity_order[:, 0]] * (slop + 1))
            // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(
            np.arange(len(candidates)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            batch_windows = windows[candidates[batch]]
            window_ids, first = self._intersect(
                batch_windows, rarity_order[batch], slop
            )
            last = first - 1
            for terms in batch_windows.T:
                last = np.where(
                    terms[window_ids] == _NO_TERM,
                    last,
                    self._next(terms[window_ids], last + 1),
                )
            within_slop = (
                last - first
                < (batch_windows != _NO_TERM).sum(axis=1)[window_ids] + slop
            )
            yield candidates[batch][window_ids[within_slop]], first[within_slop], last[
                within_slop
            ]

    def _intersect(
        self, windows: np.ndarray, rarity_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate start positions by intersecting offset-adjusted posting lists, rarest term first."""
        rarest = windows[np.arange(len(windows)), rarity_order[:, 0]]
        window_ids = np.repeat(
            np.arange(len(windows)), self._lengths[rarest] * (slop + 1)
        )
        anchors = (
            self._pairs[concat_ranges(self._starts[rarest], self._lengths[rarest])]
            & 0xFFFFFFFF
        )
        first = (anchors[:, None] - np.arange(slop + 1)).ravel() - rarity_order[
            window_ids, 0
        ]
        window_ids = window_ids[first >= 0]
        first = first[first >= 0]
        for offsets in rarity_order.T[0 if slop else 1 :]:
            offset = offsets[window_ids]
            terms = windows[window_ids, offset]
            gap = self._next(terms, first + offset) - first - offset
            is_match = (terms == _NO_TERM) | (gap <= np.where(offset, slop, 0))
            window_ids = window_ids[is_match]
            first = first[is_match]
        return window_ids, first

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given position, or 2**31 if there is none."""
        base = terms.astype(np.int64) << 32
        return np.minimum(
            self._pairs[np.searchsorted(self._pairs, base + positions)] - base, 2**31
        )
