"""Cross-document line deduplication that keeps each shared line only in its first document.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased; keys are compared by a 128-bit hash. Hashes that occur in multiple rows are partitioned
into shards. In each shard, a minimal perfect hash indexes arrays of fingerprints, counts and
owners. Documents probe those arrays, so individual lines are never shuffled or joined as text.
"""

import math
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwork.llm.buckets import salt_buckets
from tillwork.llm.perfect_hash import PerfectHash
from tillwork.llm.rows import KEY_TYPE, row_key, text_bytes
from tillwork.llm.workers import prepare_workers
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise

BROADCAST_BYTES = 64 * 2**20

# Size of an index entry: fingerprint, owner, count and perfect hash overhead.
_BYTES_PER_LINE = 8 + 8 + 4 + 1
_PROBES_PER_TASK = 1_000_000
_MAX_COUNT = 2**31 - 1
# Sentinel for a null doc_id, so that nulls sort last.
_MAX_DOC_ID = 2**63 - 1

_SHARD_SCHEMA = """shard bigint, bits array<bigint>, level_sizes array<bigint>,
    fingerprints array<bigint>, counts array<int>, owners array<bigint>"""
_KEY_FIELD = f"key {KEY_TYPE}"
_CLEANED_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"


class LineIndex(NamedTuple):
    """Materialised index of shared lines, with one row per shard, sharded by hash modulo `shard_count`."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 10, shard_lines: int = 100_000
) -> LineIndex:
    """Index the line keys of at least `min_chars` code points that occur in more than one row.

    Other keys need no entry, since they fail the fingerprint check at the slot they hash to.
    """
    by_hash = _extract_line_hashes(docs, min_chars).groupBy("hash", "fingerprint")
    doc_count = F.least(F.count("*"), F.lit(_MAX_COUNT)).cast("int")
    shared_lines = materialise(
        by_hash.agg(doc_count.alias("count"), F.min("holder").alias("owner")).where(
            "count > 1"
        )
    )
    line_count = shared_lines.count()
    shard_count = max(1, math.ceil(line_count / shard_lines))
    by_shard = shared_lines.withColumn(
        "shard", F.pmod("hash", F.lit(shard_count))
    ).groupBy("shard")
    return LineIndex(
        materialise(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)),
        shard_count,
        line_count,
        min_chars,
    )


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines and return doc_id, the cleaned text, n_lines (before dropping) and n_dropped.

    A line whose key occurs in at least `min_documents` rows is kept only in the row with the smallest
    doc_id. `index` is built from `docs` by default. If it fits in `broadcast_bytes`, it is broadcast
    and no documents are shuffled. Otherwise the hashes are shuffled to their shards and only the hits
    are joined back. Both strategies give the same result.

    A null or empty text counts as one empty line. A null doc_id sorts last. Rows tied on the
    smallest doc_id all keep the line.
    """
    cleaned = _clean_docs(
        docs.select("doc_id", "text"), index, min_documents, broadcast_bytes
    )
    return cleaned.selectExpr(
        "row.doc_id",
        "string(cleaned.text) AS text",
        "cleaned.n_lines",
        "cleaned.n_dropped",
    )


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` cleaned as in `dedup_lines`. Null texts stay null."""
    cleaned = _clean_docs(docs, index, min_documents, broadcast_bytes)
    text = F.expr("IF(row.text IS NULL, NULL, string(cleaned.text))")
    return cleaned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


class _Shard(NamedTuple):
    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def read(cls, shards: pa.Table, row: int) -> "_Shard":
        bits, level_sizes, *arrays = (
            shards[name][row].values.to_numpy()
            for name in (*PerfectHash._fields, *cls._fields[1:])
        )
        return cls(PerfectHash(bits, level_sizes), *arrays)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines, given as (hash, fingerprint), to drop from their documents."""
        slots = self.perfect_hash.slots(hashes)
        is_indexed = self.fingerprints[slots] == hashes[:, 1]
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != doc_ids)
        )


class _LineBatch:
    """A batch of texts split into lines. `rows` and `hashes` cover only lines whose key meets `min_chars`."""

    def __init__(self, texts: pa.Array, min_chars: int):
        self._lines = [text.split(b"\n") for text in texts.to_pylist()]
        self._sizes = np.array([len(lines) for lines in self._lines])
        keys = [line.strip().lower() for lines in self._lines for line in lines]
        # A code point takes at most four bytes, so decoding this prefix is enough for the length check.
        is_eligible = [
            len(key[: 4 * min_chars].decode(errors="replace")) >= min_chars
            for key in keys
        ]
        self._places = np.flatnonzero(is_eligible)
        self.rows = np.repeat(np.arange(len(texts)), self._sizes)[self._places]
        self.hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, compress(keys, is_eligible))), "<i8"
        ).reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> pa.StructArray:
        """Remove the lines flagged in `drop_mask` and return each text with its total and dropped line counts."""
        keep_mask = np.ones(self._sizes.sum(), bool)
        keep_mask[self._places[drop_mask]] = False
        keep_flags = iter(keep_mask.tolist())
        texts = pa.array(
            [b"\n".join(compress(lines, keep_flags)) for lines in self._lines],
            pa.binary(),
        )
        dropped_counts = np.bincount(self.rows[drop_mask], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [texts, self._sizes, dropped_counts], ["text", "n_lines", "n_dropped"]
        )


def _prepare_docs(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return docs.select(
        row_key(),
        doc_id.alias("holder"),
        text_bytes().alias("text"),
        F.struct("*").alias("row"),
    )


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (key, holder, hash, fingerprint) for each row's distinct line keys that meet `min_chars`."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _LineBatch(batch["text"], min_chars)
            line_hashes = pa.table(
                {
                    "row": lines.rows,
                    "hash": lines.hashes[:, 0],
                    "fingerprint": lines.hashes[:, 1],
                }
            )
            for distinct in (
                line_hashes.group_by(line_hashes.column_names, use_threads=False)
                .aggregate([])
                .to_batches()
            ):
                doc_keys = batch.select(["key", "holder"]).take(distinct["row"])
                yield doc_keys.append_column("hash", distinct["hash"]).append_column(
                    "fingerprint", distinct["fingerprint"]
                )

    return (
        _prepare_docs(docs)
        .drop("row")
        .mapInArrow(
            hash_lines, f"{_KEY_FIELD}, holder bigint, hash bigint, fingerprint bigint"
        )
    )


def _stack_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _stack_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    by_slot = lines.take(np.argsort(perfect_hash.slots(hashes)))
    arrays = {
        f"{name}s": by_slot[name].to_numpy()
        for name in ("fingerprint", "count", "owner")
    }
    record = {"shard": lines["shard"][0].as_py(), **perfect_hash._asdict(), **arrays}
    return pa.table({name: [value] for name, value in record.items()})


def _clean_docs(
    docs: DataFrame, index: LineIndex | None, min_documents: int, broadcast_bytes: int
) -> DataFrame:
    """Return (row, cleaned): each input row as a struct, and the `_LineBatch.without` result for its text."""
    index = index or build_line_index(docs)
    probe = (
        _probe_with_broadcast
        if index.line_count * _BYTES_PER_LINE <= broadcast_bytes
        else _probe_with_shuffle
    )
    return probe(docs, index, min_documents)


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shard_table = index.shards.toArrow()
    shard_count = index.shard_count
    min_chars = index.min_chars
    shards_by_id = {
        shard_id: _Shard.read(shard_table, row)
        for row, shard_id in enumerate(shard_table["shard"].to_pylist())
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines = _LineBatch(texts, min_chars)
        shard_ids = lines.hashes[:, 0] % shard_count
        line_doc_ids = doc_ids.to_numpy()[lines.rows]
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                lines.hashes[in_shard], line_doc_ids[in_shard], min_documents
            )
        return lines.without(drop_mask)

    return _prepare_docs(docs).select("row", clean("text", "holder").alias("cleaned"))


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to their shards. Shards skewed by very common lines are salted and replicated."""
    min_chars = index.min_chars

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        if len(shard):
            drop_mask = _Shard.read(shard, 0).drops(
                _stack_hashes(probes), probes["holder"].to_numpy(), min_documents
            )
        return probes.select(["key", "fingerprint"]).filter(drop_mask)

    @F.arrow_udf(_CLEANED_SCHEMA)
    def clean(texts: pa.Array, hits: pa.Array) -> pa.Array:
        lines = _LineBatch(texts, min_chars)
        fingerprints_to_drop = [set(row_hits or ()) for row_hits in hits.to_pylist()]
        row_fingerprints = zip(lines.rows.tolist(), lines.hashes[:, 1].tolist())
        return lines.without(
            np.array(
                [
                    fingerprint in fingerprints_to_drop[row]
                    for row, fingerprint in row_fingerprints
                ],
                bool,
            )
        )

    line_hashes = materialise(
        _extract_line_hashes(docs, min_chars).withColumn(
            "shard", F.pmod("hash", F.lit(index.shard_count))
        )
    )
    probes = salt_buckets(line_hashes, "shard", "key", _PROBES_PER_TASK)
    replicated_shards = index.shards.join(
        materialise(probes.select("shard", "part").distinct()), "shard"
    )
    cogrouped = probes.groupBy("shard", "part").cogroup(
        replicated_shards.groupBy("shard", "part")
    )
    duplicate_lines = cogrouped.applyInArrow(
        probe_shard, f"{_KEY_FIELD}, fingerprint bigint"
    )
    hits = materialise(
        duplicate_lines.groupBy("key").agg(F.collect_set("fingerprint").alias("hits"))
    )
    with_hits = lookup_join(
        _prepare_docs(docs).select("key", "row"), hits, "key"
    ).select("row", "row.text", "hits")
    return with_hits.select("row", clean(text_bytes(), "hits").alias("cleaned"))
