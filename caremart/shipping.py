"""Distribute the library to executors so that Python workers can import it without an install."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from caremart.files import Folder
from caremart.scratch import new_scratch_path

_ARCHIVE_NAME = "caremart-modules.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.publish(_ARCHIVE_NAME, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)
