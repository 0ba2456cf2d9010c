"""Distribute this package to executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from loanloom.sources.files import write_bytes
from loanloom.sources.scratch import new_scratch_path

LIBRARY_ROOT = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application. If imported from an archive, it is already shipped."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not LIBRARY_ROOT.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in LIBRARY_ROOT.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(LIBRARY_ROOT.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
