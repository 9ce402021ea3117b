"""Make the library importable on the Python workers of a running application."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.storage.scratch import create_app_temp_folder

_PACKAGE_DIR = Path(__file__).parent
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        target = create_app_temp_folder(spark, "code") / "starloom-workers.zip"
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.uri)
        _shipped_app_ids.add(sc.applicationId)
