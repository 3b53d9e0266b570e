"""Prepare a session's Python workers to run this package's Arrow functions."""

import io
import os
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import tillwork
from tillwork.runtime import new_scratch_path
from tillwork.sources.files import Folder

# Splitting text into words takes roughly 20x the batch size in worker memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_ARCHIVE_NAME = "tillwork-code.zip"
_distribution_lock = Lock()
_prepared_applications: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _distribution_lock:
        if spark.sparkContext.applicationId not in _prepared_applications:
            _distribute_library(spark)
            _prepared_applications.add(spark.sparkContext.applicationId)


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of the tokenizer file `name`, resolving relative names against TOKENIZER_DIR.

    Operators read the file on the driver and broadcast it, so executors do not need a local copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(tillwork.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.publish(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
