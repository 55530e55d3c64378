"""Distribute this package so that Python workers on the executors can import it."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tallyard.sources.scratch import create_scratch_folder

ARCHIVE_NAME = "tallyard.zip"

_PACKAGE_DIR = Path(__file__).parent
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to the executors, unless it runs from an archive or was already added."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(f"/{ARCHIVE_NAME}") for path in sc.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        archive_location = create_scratch_folder(spark) / ARCHIVE_NAME
        archive_location.create(buffer.getvalue())
        sc.addPyFile(archive_location.uri)
