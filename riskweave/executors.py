"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from riskweave import filesystem, workspace

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{workspace.get_application_dir(spark)}/riskweave-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_bytes_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
