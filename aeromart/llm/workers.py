"""Executor support for Python tasks: code distribution, Arrow batch size limits and shared filesystem access."""

import io
import zipfile
from functools import cache
from pathlib import Path
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from aeromart.sources.folders import write_file
from aeromart.sources.scratch import new_scratch_path

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per session, so it does not have to be installed on them.

    Also cap the Arrow batch size unless the session already sets a limit. Several copies of each batch are held
    off-heap, where Spark does not track their memory use.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, 'library', lasting=True)}.zip"
    write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and a path within it."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), str(Path(uri.removeprefix("file:")).absolute())
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if scheme == "s3a" else uri
    )
