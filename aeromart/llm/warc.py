"""Read and write web pages as a sharded WARC archive that is byte-identical across clusters and retries.

Records are sorted by URL and range-partitioned into shards of similar size, with boundaries taken from a hash-based
sample of the keys. Each shard is streamed into files that roll over at a compressed size limit. A file is written under
a temporary name and renamed on completion; its final name includes its digest, so task attempts can never overwrite
each other with different content. The archive is complete once Spark commits its manifest, and readers open only the
files listed there.
"""

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.llm.tables import search_sorted, sorted_array_literal
from aeromart.llm.warc_records import (
    Capture,
    gzip_member,
    build_info_record,
    build_page_record,
    read_pages,
)
from aeromart.llm.workers import resolve_filesystem, ship_library
from aeromart.operators.joins import salted_join
from aeromart.operators.layout import union_all
from aeromart.operators.ordered import with_row_number
from aeromart.sources.folders import exists, make_folder
from aeromart.sources.scratch import materialize, scratch_scope

MANIFEST_SCHEMA = "file string, shard int, part int, records long, bytes long, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "file string, page_id long, url string, record_id string, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, refers_to_record string"
)

_SORT_KEY = ["url", "page_id", "content"]
_SAMPLED_PER_SHARD = 64
_BATCH_BYTES = 8 << 20
_BYTES_PER_HEADER = 512


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive settings: one shard per `shard_bytes` of records, and at least `min_shards` given enough records.

    A file rolls over before its compressed size would exceed `file_bytes`; only a single oversized record can exceed
    the limit. All records use the fixed capture `date`, since wall-clock time would make the output nondeterministic.
    """

    shard_bytes: int = 4 << 30
    min_shards: int = 16
    file_bytes: int = 1_000_000_000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row and return the manifest. Raise `FileExistsError` if `folder` has a completed archive.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest id becomes the response record and the rest become revisit records.
    Null ids sort last, the URL breaks ties, and a duplicate row revisits its first copy. Ids and URLs may be null, and
    other columns are ignored. Empty input produces an archive with no files. A failed write can be retried in the same
    folder.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} holds an archive already")
    ship_library(spark)
    make_folder(spark, folder)
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(url_column).cast("string").alias("url"),
        F.col(id_column).cast("long").alias("page_id"),
        F.sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    with scratch_scope(spark):
        keys = materialize(
            records.select(*_SORT_KEY, F.length("payload").alias("bytes"))
        )
        # Each duplicate marker sorts directly before its record, so payloads are shuffled only once and never joined.
        df = union_all(
            records,
            _find_duplicate_payloads(keys.where(F.col("bytes") >= min_revisit_bytes)),
        )
        num_shards, boundaries = _compute_shard_boundaries(keys, layout)
        df = df.withColumn(
            "shard", search_sorted(boundaries, F.struct(*_SORT_KEY))
        ).repartitionById(num_shards, "shard")
        df = df.sortWithinPartitions("shard", *_SORT_KEY, F.isnull("original"))
        manifest = df.mapInArrow(
            lambda batches: _write_shards(batches, folder, layout), MANIFEST_SCHEMA
        )
        manifest.write.mode("append").json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed archive, with one row per file."""
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").distinct()


def read_archive(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Stream the files listed in the manifest and return one row per page record. Revisits have a null `payload`.

    Each record is validated against its digests and each file against its record count; corruption raises an error.
    """
    ship_library(spark)
    files = read_manifest(spark, folder).select("file", "records")
    schema = StructType.fromDDL(RECORD_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)
    return files.repartition(max(1, files.count())).mapInArrow(
        lambda batches: _read_files(batches, folder, arrow_schema), schema
    )


def _find_duplicate_payloads(keys: DataFrame) -> DataFrame:
    """Return each key whose payload occurs more than once, with the canonical record as `original`."""
    canonical = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    originals = (
        keys.groupBy("content")
        .agg(canonical.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return salted_join(keys, originals, ["content"], spread_by=_SORT_KEY).select(
        *_SORT_KEY, "original"
    )


def _compute_shard_boundaries(
    keys: DataFrame, layout: ArchiveLayout
) -> tuple[int, Column]:
    """Return the shard count and boundary keys, estimating the boundaries from a sample weighted by record size."""
    size = F.col("bytes") + _BYTES_PER_HEADER
    total_bytes = keys.agg(F.sum(size)).first()[0] or 1
    num_shards = max(layout.min_shards, ceil(total_bytes / layout.shard_bytes))
    uniform = F.xxhash64(*_SORT_KEY) / 2.0**64 + 0.5
    sample = materialize(
        keys.where(uniform < size * (num_shards * _SAMPLED_PER_SHARD / total_bytes))
        .select(*_SORT_KEY)
        .distinct()
    )
    step = max(1, ceil(sample.count() / num_shards))
    ranked = with_row_number(sample, [], _SORT_KEY, "rank", start=0)
    return num_shards, sorted_array_literal(
        ranked.where(f"rank > 0 AND rank % {step} = 0").select(*_SORT_KEY)
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 256)
        for row in batch.slice(i, 256).to_pylist()
    )
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        writer = _PartFileWriter(folder, shard, 0, layout)
        for url, record in _iter_records(shard_rows, layout.date):
            member = gzip_member(record, layout.compression_level)
            if writer.records and writer.bytes + len(member) > layout.file_bytes:
                yield writer.commit()
                writer = _PartFileWriter(folder, shard, writer.part + 1, layout)
            writer.add(url, member)
        yield writer.commit()


def _iter_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[str | None, bytes]]:
    for page, page_rows in groupby(
        rows, lambda row: Capture(row["page_id"], row["url"], row["content"])
    ):
        original, occurrence = None, 0
        for row in page_rows:
            if marker := row["original"]:
                original = Capture(marker["page_id"], marker["url"], page.content)
                continue
            refers_to = None if page == original and not occurrence else original
            yield page.url, build_page_record(
                page, occurrence, row["payload"], date, refers_to
            )
            occurrence += 1


class _PartFileWriter:
    """Writes a part file under a temporary name unique to this task attempt."""

    def __init__(self, folder: str, shard: int, part: int, layout: ArchiveLayout):
        self.shard = shard
        self.part = part
        self.records = 0
        self.bytes = 0
        self._stem = f"pages-{shard:05d}-{part:05d}"
        self._digest = hashlib.sha256()
        self._urls = []
        self._file_system, self._folder = resolve_filesystem(folder)
        self._temporary = f"{self._folder}/.{self._stem}-{uuid4().hex}.open"
        self._stream = self._file_system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._write(
            gzip_member(
                build_info_record(self._stem, layout.date), layout.compression_level
            )
        )

    def add(self, url: str | None, member: bytes) -> None:
        self._write(member)
        self._urls[1:] = [url]
        self.records += 1

    def commit(self) -> pa.RecordBatch:
        """Close the file, move it to its final name and return its manifest row."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{self._stem}-{digest[:16]}.warc.gz"
        self._file_system.move(self._temporary, f"{self._folder}/{name}")
        return pa.record_batch(
            {
                "file": [name],
                "shard": pa.array([self.shard], pa.int32()),
                "part": pa.array([self.part], pa.int32()),
                "records": [self.records],
                "bytes": [self.bytes],
                "sha256": [digest],
                "first_url": pa.array(self._urls[:1], pa.string()),
                "last_url": pa.array(self._urls[-1:], pa.string()),
            }
        )

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self.bytes += len(member)


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, buffered_bytes, count = [], 0, 0
        with file_system.open_input_stream(
            f"{path}/{entry['file']}", compression=None
        ) as stream:
            for count, page in enumerate(
                read_pages(io.BufferedReader(gzip.GzipFile(fileobj=stream))), 1
            ):
                pages.append(page | {"file": entry["file"]})
                buffered_bytes += page["payload_bytes"] + _BYTES_PER_HEADER
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {count} records, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)
