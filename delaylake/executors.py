"""Making this package importable by the Python workers that run its Arrow decode step.

On a cluster the package is installed on the executors (a wheel, or
``--py-files``). A local session started from a source checkout may run its
Python workers with a different import path, so there the package is zipped
once per Spark context and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ensure_importable(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        pkg = _package_dir()
        root = os.path.dirname(pkg)
        archive = os.path.join(tempfile.mkdtemp(prefix="delaylake-pyfiles-"), "delaylake.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, root))
        sc.addPyFile(archive)
        _shipped.add(key)
