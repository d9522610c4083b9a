"""Token files: Parquet with one list of token ids per document, in doc_id order.

Ids are dictionary encoded, document numbers and positions delta encoded.  Small
row groups and pages with indexes let a reader fetch a range of documents, or
the positions of all documents without any ids.  Each row knows its place in
its file part, so positions in the whole corpus need only the parts' totals.

Null and empty texts are a single end token.  Rows with equal doc_id stay side
by side in any order; a null doc_id comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encode import Encoder
from tillroll.llm.words import slice_bounds

END_ID = 2
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "500",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every text and write a new folder of token files at ``path``."""
    encoder = Encoder(tokenizer_json, end_id)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slice_bounds(batch.column("text")):
                ids, ends = encoder.encode(batch.column("text").slice(a, b - a))
                edges = np.append(0, ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.full(b - a, part), pa.int32()),
                     pa.array(position + edges[:-1]), pa.array(np.diff(edges)),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view("<i4")))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                position += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids.

    Columns that are not used are not read, and filters on doc_id skip pages.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size")).collect()
    starts, total = [], 0
    for part, size in sorted(totals):
        starts.append((part, total))
        total += size
    parts = spark.createDataFrame(starts, "part int, earlier bigint")
    return (files.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("earlier") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of a list of ids written as little-endian 32-bit numbers."""
    def of(lists: pa.Array) -> pa.Array:
        edges = lists.offsets.to_numpy()
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())

    return F.arrow_udf(of, "bigint")(ids)
