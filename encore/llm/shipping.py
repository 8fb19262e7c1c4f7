"""Makes this package importable on executors of sessions that were started without it."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send a zip of the package to all executors, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        if os.path.isdir(package):  # else it came from a zip already
            base = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="encore-")), "encore_package")
            context.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(context.applicationId)
