"""On-disk storage for token ids, entropy-coded in independently decodable blocks.

A store is a directory with two entries::

    blocks/     :mod:`ledgersieve.llm.rans` blocks in ascending doc_id order, one per Parquet row,
                with the ids and lengths of their documents
    store.json  the frequency table shared by all blocks, and the starting token offset of each file

Parquet is only the container format. It makes the files splittable and lets Spark commit them on any file
system despite task failures. ``store.json`` is written last, so its presence marks a complete store.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledgersieve.llm.documents import ensure_parallelism, select_texts
from ledgersieve.llm.rans import FrequencyTable, decode_block, encode_block
from ledgersieve.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    iter_rows,
    split_batches,
    unpack_binary_column,
)
from ledgersieve.llm.tokenizing import BroadcastTokenizer
from ledgersieve.sources.storage import (
    SMALL_ROW_GROUP_OPTIONS,
    ScratchSpace,
    read_json,
    write_json,
)
from ledgersieve.tuning import num_shuffle_partitions

_BLOCK_SCHEMA = "file int, first_token long, tokens long, doc_ids array<long>, lengths array<long>, block binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write a new store. An existing store is not overwritten.

    Token frequencies are counted over all documents. Each block holds whole documents totalling about
    ``block_tokens`` tokens. A null or empty text is encoded as just ``end_id``, and an empty input produces
    a store with no blocks. For other edge cases see :mod:`ledgersieve.llm.documents`.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    dtype = tokenizer.dtype
    num_files = num_shuffle_partitions(spark)

    def tokenize(batches: Batches) -> Iterator[Sequence]:
        return (
            (doc_ids, pack(ids, offsets))
            for doc_ids, ids, offsets in tokenizer.encode(batches)
        )

    def encode_partition(batches: Batches) -> Iterator[Sequence]:
        first_token = 0
        for batch in split_batches(batches, block_tokens * dtype.itemsize):
            ids, offsets = unpack_binary_column(batch["ids"], dtype)
            doc_index = [batch["doc_id"].to_numpy()], [np.diff(offsets)]
            yield batch["file"][:1], [first_token], [len(ids)], *doc_index, [
                encode_block(ids, freq_table)
            ]
            first_token += len(ids)

    with ScratchSpace(spark, "token-store") as scratch:
        texts = ensure_parallelism(select_texts(documents))
        tokens = scratch.stage(
            map_batches(texts, tokenize, "doc_id long, ids binary"), "tokens"
        )
        freq_table = FrequencyTable.from_counts(
            _count_token_ids(tokens, tokenizer.size, dtype)
        )
        ordered = tokens.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        blocks = map_batches(
            ordered.withColumn("file", spark_partition_id()),
            encode_partition,
            _BLOCK_SCHEMA,
        )
        blocks.write.options(compression="none", **SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{path}/blocks"
        )
    tokens_per_file = dict(_blocks(spark, path).groupBy("file").sum("tokens").collect())
    file_starts = lengths_to_offsets(
        [tokens_per_file.get(file_id, 0) for file_id in range(num_files)]
    ).tolist()
    write_json(
        spark,
        f"{path}/store.json",
        {"file_starts": file_starts, "frequencies": freq_table.frequencies.tolist()},
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode a store in parallel. A corrupt block fails the job.

    Returns ``doc_id``, ``start`` (the total token count of all earlier documents), ``n_tokens``, and ``ids``
    as little-endian unsigned 32-bit integers.
    """
    manifest = read_json(spark, f"{path}/store.json")
    freq_table = FrequencyTable(manifest["frequencies"])
    file_starts = manifest["file_starts"]

    def decode_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, 1 << 20):
            for file_id, first_token, _, doc_ids, lengths, block in iter_rows(batch):
                offsets = lengths_to_offsets(lengths)
                starts = file_starts[file_id] + first_token + offsets[:-1]
                yield doc_ids, starts, lengths, pack(
                    decode_block(block, freq_table), offsets
                )

    return map_batches(
        _blocks(spark, path),
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _count_token_ids(tokens: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Sequence]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, 1 << 20):
            counts += np.bincount(
                unpack_binary_column(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(tokens.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
