"""An n-gram language model with counts stored in log-frequency Bloom filters.

Each text is tokenized into ASCII-lowercased words plus an end token. Smoothing is interpolated absolute
discounting with a discount of one. With ``c`` for counts and ``s(h)`` for the number of distinct successors of ``h``:

    P(w | h) = (max(c(h w) - 1, 0) + s(h) P(w | h without its first token)) / c(h)

Singleton n-grams have a discounted count of zero, and histories with no repeated successor reduce to the
lower-order estimate, so neither is stored. Table 0 holds exact unigram counts, keyed by XXH64, for the
add-half base distribution. Each higher order has two filters: one for ``c(h w) - 1`` followed by one
for ``s(h)``. Each shard of a table is built by the task that aggregates its counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_binary_array,
    changes,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from fleetgauge.llm.bloom import build_shard, dequantize_levels, probe_levels
from fleetgauge.llm.documents import (
    IDENTITY_COLUMNS,
    ROW_BYTES,
    annotate_texts,
    limit_arrow_batch_size,
    text_column,
    iter_text_slices,
    with_identity,
)
from fleetgauge.llm.hashing import avalanche, xxh64
from fleetgauge.llm.packed_counts import (
    PACKED_COUNTS_SCHEMA,
    sum_by_key,
    sort_by_width,
    pack_counts,
    unpack_counts,
)
from fleetgauge.llm.shared_array import SharedArray
from fleetgauge.llm.texts import find_words
from fleetgauge.session import parallelism
from fleetgauge.workspace import materialize_step

_UNIGRAM_TABLE = 0
_END_TOKEN = 1
# The low bits of an n-gram's key depend only on its history, so counts can be aggregated by history.
_HISTORY_MASK = np.uint64((1 << 40) - 1)
_SHARD_TEXT_BYTES = 1 << 22
_SHARDS_PER_FILE = 16
_FETCH_BYTES = 1 << 23
_SLICES_PER_SUBTOTAL = 12
_SCORING_SLICE_BYTES = 1 << 20
_SHARD_SCHEMA = "table int, shard int, data binary, keys long, total long"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class NgramModel:
    """A trained, sharded n-gram model.

    ``shards`` is a materialized table of ``size`` bytes. ``tokens`` and ``vocabulary`` are the total and
    distinct token counts.
    """

    shards: DataFrame
    shards_per_table: int
    order: int
    base: float
    tokens: int
    vocabulary: int
    size: int


def train_ngram_model(
    docs: DataFrame, order: int = 3, base: float = 1.5, bits_per_entry: int = 16
) -> NgramModel:
    """Train a model on the full text of each document, quantizing n-gram counts to powers of ``base``.

    A null or empty text contributes only its end token, and rows are not deduplicated. Empty input produces
    a model that assigns probability one to every text.
    """
    texts = docs.select(text_column().alias("text"))
    text_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    num_shards = max(parallelism(docs.sparkSession), text_bytes // _SHARD_TEXT_BYTES)
    count_table_ids = [_UNIGRAM_TABLE, *range(1, 2 * order - 1, 2)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slices in itertools.batched(
            iter_text_slices(batches), _SLICES_PER_SUBTOTAL
        ):
            keys_by_table = {table_id: [] for table_id in count_table_ids}
            for keys, _ in (
                _compute_ngram_keys(text_slice, order) for text_slice in text_slices
            ):
                for table_id in count_table_ids:
                    keys_by_table[table_id].append(keys[table_id][keys[table_id] > 0])
            for table_id in count_table_ids:
                yield pack_counts(
                    table_id,
                    *np.unique(
                        np.concatenate(keys_by_table.pop(table_id)), return_counts=True
                    ),
                    num_shards,
                )

    def build_count_shard(rows: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(*unpack_counts(rows))
        if rows["table"][0].as_py() == _UNIGRAM_TABLE:
            return _build_shard_row(
                rows, np.column_stack([keys, counts.view(np.uint64)]), counts
            )
        return _build_shard_row(
            rows, build_shard(keys, counts - 1, base, bits_per_entry), counts
        )

    def compute_successor_terms(rows: pa.Table) -> pa.Table:
        """Return the terms that sum to ``s(h)``: ``c(h)``, and ``1 - c(h w)`` for each repeated successor ``w``."""
        table_id, (keys, counts) = rows["table"][0].as_py(), sum_by_key(
            *unpack_counts(rows)
        )
        keys = keys[counts > 1]
        counts = counts[counts > 1]
        n = count_table_ids.index(table_id) + 1
        terms = []
        if n > 1:
            terms.append(
                pack_counts(
                    2 * n - 2,
                    *sum_by_key(avalanche(keys & _HISTORY_MASK), 1 - counts),
                    num_shards,
                )
            )
        if n < order:
            terms.append(
                pack_counts(
                    2 * n,
                    *sum_by_key(avalanche(avalanche(keys) & _HISTORY_MASK), counts),
                    num_shards,
                )
            )
        return pa.Table.from_batches(terms) if terms else rows[:0]

    def build_successor_shard(rows: pa.Table) -> pa.Table:
        keys, terms = unpack_counts(rows)
        keys, sums = sum_by_key(keys, np.column_stack([terms, terms < 0]))
        keys = keys[sums[:, 1] > 0]
        successor_counts = sums[sums[:, 1] > 0, 0].clip(1)
        return _build_shard_row(
            rows,
            build_shard(keys, successor_counts, base, bits_per_entry),
            successor_counts,
        )

    grouped_counts = texts.mapInArrow(count_ngrams, PACKED_COUNTS_SCHEMA).groupBy(
        "table", "shard"
    )
    grouped_terms = grouped_counts.applyInArrow(
        compute_successor_terms, PACKED_COUNTS_SCHEMA
    ).groupBy("table", "shard")
    shards_df = grouped_counts.applyInArrow(build_count_shard, _SHARD_SCHEMA).union(
        grouped_terms.applyInArrow(build_successor_shard, _SHARD_SCHEMA)
    )
    shards_df = shards_df.repartitionById(
        -(-num_shards // _SHARDS_PER_FILE),
        (F.col("shard") / _SHARDS_PER_FILE).cast("int"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        shards_df = materialize_step(
            shards_df.withColumn("size", F.octet_length("data"))
        )
    unigram_aggs = (
        F.sum(F.when(F.col("table") == _UNIGRAM_TABLE, F.col(name)))
        for name in ("total", "keys")
    )
    totals = shards_df.agg(*unigram_aggs, F.sum("size")).first()
    return NgramModel(
        shards_df, num_shards, order, base, *(total or 0 for total in totals)
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = 1 << 28,
    block_bytes: int = _SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

    ``score`` is the log probability of the full text under the model, and ``base_score`` uses only its unigrams.
    Models of up to ``max_broadcast_bytes`` are broadcast. For larger models, lookups are shuffled to the model's
    shards in blocks of about ``block_bytes`` of text, which gives the same result. A null or empty text is
    scored as a single end token, and duplicate rows each get a result.
    """
    docs = docs.select("doc_id", "text")
    can_broadcast = model.size <= max_broadcast_bytes
    scored_df = (
        _score_by_broadcast(docs, model)
        if can_broadcast
        else _score_by_shuffle(docs, model, block_bytes)
    )
    return scored_df.select("doc_id", *_SCORE_COLUMNS)


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's key in every table (0 if its history is too short) and the token offsets of the texts."""
    words = find_words(pc.ascii_lower(texts))
    tokens = np.insert(
        xxh64(words.data, words.starts, words.ends), words.offsets[1:], _END_TOKEN
    )
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = np.empty((2 * order - 1, len(tokens)), np.uint64)
    ngrams = tokens
    positions = _token_positions(offsets)
    keys[_UNIGRAM_TABLE] = tokens
    for n in range(2, order + 1):
        # The previous text's end token also serves as the start token.
        history = avalanche(np.roll(ngrams, 1))
        ngrams = (avalanche(history + tokens) & ~_HISTORY_MASK) | (
            history & _HISTORY_MASK
        )
        keys[2 * n - 3], keys[2 * n - 2] = ngrams, avalanche(history & _HISTORY_MASK)
        keys[2 * n - 3 : 2 * n - 1, positions < n - 2] = 0
    return keys, offsets


def _token_positions(offsets: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))


def _build_shard_row(rows: pa.Table, data: np.ndarray, counts: np.ndarray) -> pa.Table:
    shard_key = {name: rows[name][:1] for name in ("table", "shard")}
    return pa.table(
        {
            **shard_key,
            "data": [data.tobytes()],
            "keys": [len(counts)],
            "total": [int(counts.sum())],
        }
    )


def _load_table(
    table_id: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a table's shards from a ragged array to the format :func:`_lookup_keys` expects."""
    if table_id == _UNIGRAM_TABLE:
        return data[::2].copy(), data[1::2].astype(
            np.min_scalar_type(data[1::2].max(initial=0))
        )
    return data, offsets


def _lookup_keys(
    table_id: int, table_arrays: Sequence[np.ndarray], keys: np.ndarray, base: float
) -> np.ndarray:
    """Return the unsigned value stored for each key: an exact unigram count or a Bloom filter quantization level."""
    if table_id != _UNIGRAM_TABLE:
        return probe_levels(*table_arrays, keys, base)
    vocab_keys, counts = table_arrays
    if not len(vocab_keys):
        return np.zeros(len(keys), np.uint64)
    indices = np.searchsorted(vocab_keys[:-1], keys)
    return np.where(vocab_keys[indices] == keys, counts[indices], 0).astype(np.uint64)


def _decode_counts(table_id: int, encoded: np.ndarray, base: float) -> np.ndarray:
    return (
        encoded.astype(np.float64)
        if table_id == _UNIGRAM_TABLE
        else dequantize_levels(encoded, base)
    )


def _compute_scores(
    lookup_counts: Callable[[int, np.ndarray], np.ndarray],
    offsets: np.ndarray,
    order: int,
    total_tokens: int,
    vocab_size: int,
) -> tuple[np.ndarray, ...]:
    """Compute the ``_SCORE_SCHEMA`` columns for each text.

    ``lookup_counts(table_id, indices)`` returns the counts for the tokens at those indices. An n-gram cannot be
    more frequent than its prefix or suffix, and applying that bound avoids most probes and false positives.
    """
    positions = _token_positions(offsets)
    counts = lookup_counts(_UNIGRAM_TABLE, np.arange(offsets[-1]))
    probabilities = (counts + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
    num_known = row_sums(counts > 0, offsets, np.int64)
    base_scores = row_sums(np.log10(probabilities), offsets)
    for n in range(2, order + 1):
        history_counts = np.roll(counts, 1)
        discounted = np.zeros(len(counts))
        indices = np.flatnonzero((positions >= n - 2) & (history_counts > 1))
        successor_counts = lookup_counts(2 * n - 2, indices)
        indices = indices[successor_counts > 0]
        successor_counts = successor_counts[successor_counts > 0]
        candidates = indices[counts[indices] > 1]
        discounted[candidates] = np.minimum(
            lookup_counts(2 * n - 3, candidates),
            np.minimum(history_counts[candidates], counts[candidates]) - 1,
        )
        totals = np.maximum(
            history_counts[indices], discounted[indices] + successor_counts
        )
        probabilities[indices] = (
            discounted[indices] + successor_counts * probabilities[indices]
        ) / totals
        counts = discounted + (discounted > 0)
    return (
        np.diff(offsets),
        num_known,
        base_scores,
        row_sums(np.log10(probabilities), offsets),
    )


def _score_by_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order
    base = model.base
    total_tokens = model.tokens
    vocab_size = model.vocabulary
    tables = [_broadcast(model, table_id) for table_id in range(2 * order - 1)]

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        keys, offsets = _compute_ngram_keys(texts, order)

        def lookup_counts(table_id: int, indices: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(
                keys[table_id][indices], return_inverse=True
            )
            encoded = _lookup_keys(
                table_id,
                [shared.values for shared in tables[table_id]],
                unique_keys,
                base,
            )
            return _decode_counts(table_id, encoded, base)[inverse]

        return _compute_scores(lookup_counts, offsets, order, total_tokens, vocab_size)

    return annotate_texts(docs, score_batch, _SCORE_SCHEMA, _SCORING_SLICE_BYTES)


def _broadcast(model: NgramModel, table_id: int) -> list[SharedArray]:
    """Broadcast a table, collecting a few shards at a time because Spark holds several copies of in-flight data."""
    shards_df = model.shards.filter(F.col("table") == table_id)
    sizes = np.zeros(model.shards_per_table, np.int64)
    for shard_id, size in shards_df.select("shard", "size").collect():
        sizes[shard_id] = size
    spark = shards_df.sparkSession
    offsets = lengths_to_offsets(sizes)

    def fetch_shards(start: int, end: int) -> np.ndarray:
        fetched = (
            shards_df.filter(F.col("shard").between(start, end - 1))
            .select("shard", "data")
            .toArrow()
        )
        return from_binary_array(fetched.sort_by("shard")["data"])[0].view(np.uint64)

    chunk_starts = np.flatnonzero(changes(offsets[:-1] // _FETCH_BYTES)).tolist()
    chunks = itertools.starmap(
        fetch_shards, itertools.pairwise([*chunk_starts, len(sizes)])
    )
    if table_id == _UNIGRAM_TABLE:
        return [
            SharedArray(spark, [column])
            for column in _load_table(table_id, np.concatenate([*chunks]), offsets // 8)
        ]
    return [SharedArray(spark, chunks), SharedArray(spark, [offsets // 8])]


def _score_by_shuffle(
    docs: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    """Score texts by shuffling each block's packed, distinct keys to their shards and reading the results in key order."""
    order = model.order
    base = model.base
    total_tokens = model.tokens
    vocab_size = model.vocabulary
    num_shards = model.shards_per_table

    def compute_block_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _compute_ngram_keys(
            block["text"].cast(pa.string()).combine_chunks(), order
        )

    def build_probes(block: pa.Table) -> pa.Table:
        unique_keys = (
            keys[changes(keys)] for keys in np.sort(compute_block_keys(block)[0])
        )
        packed = [
            pack_counts(table_id, keys, np.zeros(len(keys), np.int8), num_shards)
            for table_id, keys in enumerate(unique_keys)
        ]
        probes = pa.Table.from_batches(packed)
        return probes.append_column("block", pa.repeat(block["block"][0], len(probes)))

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        results = pa.array([], pa.binary())
        if len(probes):
            table_id = probes["table"][0].as_py()
            data = from_binary_array(shard["data"])[0].view(np.uint64)
            probes = sort_by_width(probes)
            encoded = _lookup_keys(
                table_id,
                _load_table(table_id, data, np.array([0, len(data)])),
                unpack_counts(probes)[0],
                base,
            )
            results = to_binary_array(
                encoded,
                lengths_to_offsets(probes["size"].to_numpy()) * encoded.itemsize,
            )
        return probes.select(["block", "table", "first"]).append_column("held", results)

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        keys, offsets = compute_block_keys(block)
        results = results.take(np.argsort(results["first"].to_numpy().view(np.uint64)))

        def lookup_counts(table_id: int, indices: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys[table_id], return_inverse=True)
            encoded = from_binary_array(
                results.filter(pc.field("table") == table_id)["held"]
            )[0]
            return _decode_counts(
                table_id,
                encoded.view(f"u{len(encoded) // len(unique_keys)}")[inverse[indices]],
                base,
            )

        scores = dict(
            zip(
                _SCORE_COLUMNS,
                _compute_scores(
                    lookup_counts, offsets, order, total_tokens, vocab_size
                ),
            )
        )
        return pa.table({**{name: block[name] for name in IDENTITY_COLUMNS}, **scores})

    keyed_docs = with_identity(docs).withColumn("text", text_column())
    num_blocks = (
        keyed_docs.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // block_bytes + 1
    blocks = keyed_docs.select(*IDENTITY_COLUMNS, "text").dropDuplicates(
        IDENTITY_COLUMNS
    )
    blocks = blocks.withColumn(
        "block", F.pmod(F.xxhash64(*IDENTITY_COLUMNS), F.lit(num_blocks))
    ).groupBy("block")

    # When scoring more text than the model was trained on, replicate each shard to spread its probes across tasks.
    num_replicas = -(-num_blocks // num_shards)
    probes = blocks.applyInArrow(
        build_probes, f"{PACKED_COUNTS_SCHEMA}, block long"
    ).withColumn("copy", F.col("block") % num_replicas)
    replica_id = F.explode(
        F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))
    ).alias("copy")
    replicated_shards = model.shards.select(
        "table", "shard", "data", replica_id
    ).groupBy("table", "shard", "copy")
    results = probes.groupBy("table", "shard", "copy").cogroup(replicated_shards)
    results = results.applyInArrow(
        probe_shard, "block long, table int, first long, held binary"
    )
    scores = blocks.cogroup(results.groupBy("block")).applyInArrow(
        score_block, f"_id long, _text_hash long, {_SCORE_SCHEMA}"
    )
    return keyed_docs.drop("text").join(scores, IDENTITY_COLUMNS)
