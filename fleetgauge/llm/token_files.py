"""Write and read a corpus as Huffman-encoded token ids.

A token directory consists of three Parquet tables, so it can be stored on any file system that Spark supports:

* ``documents``: the documents in order, each with ``doc_id``, ``n_tokens``, its encoded ``payload``, the bit
  offsets of its blocks (``checkpoints``), its partition (``part``), and its token ``offset`` in that partition.
* ``parts``: the global token offset of each partition (``part_start``).
* ``code``: one row with the code ``lengths`` by id, which define the canonical code, and ``block_tokens``.
  It is written last, so its presence marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import Folder
from fleetgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
)
from fleetgauge.llm.documents import add_computed_columns, annotate_texts, iter_slices
from fleetgauge.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from fleetgauge.llm.tokenizing import TextEncoder
from fleetgauge.workspace import get_shared_dir

_TOKENIZING_SLICE_BYTES = 1 << 22
_DECODING_SLICE_BYTES = 1 << 20
_ROW_GROUP_BYTES = 1 << 24


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    order: Sequence[Column] = (),
    max_code_bits: int = 18,
    block_tokens: int = 256,
    part_tokens: int = 1 << 27,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids to the new directory ``path``.

    The Huffman code is optimal for the corpus token frequencies, with code lengths limited to ``max_code_bits``.
    Documents are sorted by ``order``, ``doc_id`` (nulls last) and text hash into partitions of at most about
    ``part_tokens`` tokens. A null or empty text is stored as just ``eos_id``, duplicate rows are preserved, and
    no other columns are stored.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    vocabulary_size = max(encoder.vocabulary_size, eos_id + 1)
    id_dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        ids, offsets = encoder(texts)
        ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        n_tokens = np.diff(offsets) + 1
        return n_tokens, to_binary_array(
            ids, lengths_to_offsets(n_tokens) * id_dtype.itemsize
        )

    sort_key = F.struct(*order, F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    keyed_df = docs.select(sort_key.alias("sort_key"), "doc_id", "text")
    tokenized = annotate_texts(
        keyed_df, tokenize, "n_tokens long, ids binary", _TOKENIZING_SLICE_BYTES
    ).drop("text")
    with _materialize_tokens(tokenized) as tokenized:
        counts = _count_ids(tokenized, id_dtype, vocabulary_size)
        code = CanonicalHuffmanCode(
            compute_code_lengths(counts, max_code_bits), block_tokens
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism, int(counts.sum()) // part_tokens + 1
        )
        _write_in_order(_encode(tokenized, id_dtype, code), path, n_partitions)
    metadata = pa.table(
        {"lengths": [code.lengths.tobytes()], "block_tokens": [block_tokens]}
    )
    spark.createDataFrame(metadata).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    metadata = spark.read.parquet(f"{path}/code").first()
    code = CanonicalHuffmanCode(
        np.frombuffer(metadata["lengths"], np.uint8), metadata["block_tokens"]
    )

    def decode(
        payloads: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> list[pa.Array]:
        ids = code.decode(
            *from_binary_array(payloads),
            from_list_array(checkpoints)[0],
            n_tokens.to_numpy(),
        )
        return [
            to_binary_array(
                ids.astype("<u4", copy=False),
                4 * lengths_to_offsets(n_tokens.to_numpy()),
            )
        ]

    # Safe to broadcast: there is one row per file, and the driver already holds the file listing.
    parts_df = F.broadcast(spark.read.parquet(f"{path}/parts"))
    documents_df = spark.read.parquet(f"{path}/documents").join(parts_df, "part")
    input_columns = ["payload", "checkpoints", "n_tokens"]
    decoded_df = add_computed_columns(
        documents_df, decode, "ids binary", input_columns, _DECODING_SLICE_BYTES
    )
    return decoded_df.select(
        "doc_id",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def input_file_order() -> list[Column]:
    """Return ``order`` columns that sort by input file name and preserve the row order within each file."""
    return [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


@contextmanager
def _materialize_tokens(tokenized: DataFrame) -> Iterator[DataFrame]:
    """Stage token ids for counting and encoding. Zstandard compresses them much better than the default codec."""
    spark = tokenized.sparkSession
    with Folder(spark, get_shared_dir(spark)).staging("token-ids") as staging_dir:
        tokenized.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            staging_dir.path, compression="zstd"
        )
        yield spark.read.schema(tokenized.schema).parquet(staging_dir.path)


def _count_ids(
    tokenized: DataFrame, id_dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                counts += np.bincount(
                    from_binary_array(batch["ids"][row_slice])[0].view(id_dtype),
                    minlength=vocabulary_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode(
    tokenized: DataFrame, id_dtype: np.dtype, code: CanonicalHuffmanCode
) -> DataFrame:
    def encode(ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, offsets = from_binary_array(ids)
        payloads, checkpoints = code.encode(
            data.view(id_dtype), offsets // id_dtype.itemsize
        )
        return to_binary_array(*payloads), to_list_array(*checkpoints)

    return add_computed_columns(
        tokenized, encode, "payload binary, checkpoints array<long>", ["ids"]
    ).drop("ids")


def _write_in_order(encoded_df: DataFrame, path: str, n_partitions: int) -> None:
    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_start = 0
        for batch in batches:
            offsets = batch_start + lengths_to_offsets(batch["n_tokens"].to_numpy())
            batch_start = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    spark = encoded_df.sparkSession
    sorted_df = encoded_df.repartitionByRange(
        n_partitions, "sort_key"
    ).sortWithinPartitions("sort_key")
    sorted_df = sorted_df.drop("sort_key").withColumn("part", F.spark_partition_id())
    writer = sorted_df.mapInArrow(
        add_offsets, f"{sorted_df.schema.toDDL()}, offset long"
    ).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(f"{path}/documents")

    part_sizes = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    part_sizes = part_sizes.toArrow().sort_by("part")
    part_starts = pa.table(
        {
            "part": part_sizes["part"],
            "part_start": lengths_to_offsets(part_sizes["tokens"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(part_starts).coalesce(1).write.parquet(f"{path}/parts")
