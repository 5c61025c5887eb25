"""Count tokens per document in flat, unindexed token files by scanning for separators.

Files are split into fixed-size blocks regardless of document boundaries, so even a single large file is processed in
parallel. Each task reads its blocks and finds the separators with one vectorized comparison. A prefix scan over one
summary row per block then gives each block the number of documents that ended before it and the start offset of the
document that continues into it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.arrays import to_list_array
from aeromart.llm.workers import resolve_filesystem, ship_library
from aeromart.operators.joins import explode_range
from aeromart.operators.ordered import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)
from aeromart.sources.scratch import materialize

_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: raw ids of NumPy type `dtype`, with `separator` terminating each document.

    Files are read `block_tokens` tokens at a time. The block size does not affect the result.
    """

    separator: int
    dtype: str = "<u2"
    block_tokens: int = 1 << 22

    def __post_init__(self):
        if not 0 <= self.separator <= np.iinfo(self.dtype).max:
            raise ValueError(
                f"The separator {self.separator} is no id of type {self.dtype}"
            )

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def document_lengths(
    spark: SparkSession, folder: str, fmt: TokenFormat, pattern: str = "*.bin"
) -> DataFrame:
    """Return `file`, `ordinal`, `start`, `n_tokens` and `terminated` for each document in the files under `folder`.

    `ordinal` and `start` are the zero-based document index and token offset within the file. `n_tokens` excludes the
    separator, so consecutive separators produce a document of 0 tokens. A document may span any number of blocks.
    Tokens after a file's last separator form a document with `terminated` set to false. Empty files and folders
    produce no rows. A file that ends in the middle of a token raises an error.
    """
    ship_library(spark)
    blocks = _plan_blocks(spark, folder, fmt, pattern)
    schema = "file string, block long, separators int, ends array<long>"
    scanned = materialize(
        blocks.mapInArrow(lambda batches: _scan(batches, fmt), schema)
    )

    summaries = scanned.select(
        "file", "block", "separators", F.array_max("ends").alias("last_end")
    )
    aggs = {
        "ended_before": sum_preceding(F.col("separators")),
        "open_since": max_preceding(F.col("last_end") + 1),
    }
    offsets = with_running_aggregates(summaries, ["file"], ["block"], **aggs).select(
        "file", "block", *aggs
    )

    spans = F.transform(
        "ends",
        lambda end, i: F.struct(
            (F.get("ends", i - 1) + 1).alias("start"), end.alias("end")
        ),
    )
    documents = scanned.join(offsets, ["file", "block"]).select(
        "*", F.posexplode(spans).alias("place", "span")
    )
    start = F.coalesce("span.start", "open_since", F.lit(0))
    return documents.select(
        "file",
        (F.col("ended_before") + F.col("place")).alias("ordinal"),
        start.alias("start"),
        (F.col("span.end") - start).alias("n_tokens"),
        (F.col("place") < F.col("separators")).alias("terminated"),
    )


def _plan_blocks(
    spark: SparkSession, folder: str, fmt: TokenFormat, pattern: str
) -> DataFrame:
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    size_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of a token"))
    )
    size = F.when(
        F.col("length") % fmt.token_bytes == 0, F.expr(f"length div {fmt.token_bytes}")
    ).otherwise(size_error)
    files = materialize(
        listing.filter("length > 0").select(
            F.col("path").alias("file"), size.alias("size")
        )
    )
    total_tokens = files.agg(F.sum("size")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(total_tokens / fmt.block_tokens / _BLOCKS_PER_TASK),
    )
    blocks = explode_range(
        files,
        F.lit(0).cast("long"),
        F.expr(f"(size - 1) div {fmt.block_tokens}"),
        "block",
    )
    return blocks.repartition(num_tasks)


def _scan(
    batches: Iterable[pa.RecordBatch], fmt: TokenFormat
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets within its file: the separators, then end of file if unterminated."""
    for batch in batches:
        for block in batch.to_pylist():
            offset = block["block"] * fmt.block_tokens
            num_tokens = min(fmt.block_tokens, block["size"] - offset)
            file_system, path = resolve_filesystem(block["file"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    num_tokens * fmt.token_bytes, offset * fmt.token_bytes
                )
            ids = np.frombuffer(content, fmt.dtype, num_tokens)
            separators = offset + np.flatnonzero(ids == fmt.separator)
            is_unterminated = (
                offset + num_tokens == block["size"] and ids[-1] != fmt.separator
            )
            ends = (
                np.append(separators, block["size"]) if is_unterminated else separators
            )
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "block": [block["block"]],
                    "separators": pa.array([len(separators)], pa.int32()),
                    "ends": to_list_array(np.array([0, len(ends)]), ends),
                }
            )
