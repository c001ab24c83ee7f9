"""Functions over Arrow batches that run in the executors' Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import shopledger

_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let the session's workers import this package, wherever it is installed on the driver."""
    sc = spark.sparkContext
    if sc.applicationId in _SENT:
        return
    root = Path(shopledger.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="shopledger-package-"), "shopledger.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    sc.addPyFile(archive)
    _SENT.add(sc.applicationId)


def per_value(make: Callable[[], Callable], kind: pa.DataType, spark_type: str) -> Callable[..., Column]:
    """A column function that applies ``make()`` to each value.

    ``make`` runs once per task and returns the function for single values, so it can
    fetch what the worker keeps between tasks. Each value is computed once, however
    often the column is used.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield pa.array((apply(x.as_py()) for x in batch), kind, size=len(batch))

    return whole_batches(run, spark_type)


def whole_batches(run: Callable, spark_type: str) -> Callable[..., Column]:
    """A column function from an iterator of Arrow arrays to one of the same lengths."""
    send_package(SparkSession.active())
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, spark_type).asNondeterministic()


_KEPT: dict = {}


def kept(build: Callable, model):
    """``build(model)``, made once per worker process and kept between its tasks.

    Models are told apart by their ``key``; only the newest of each kind is kept.
    """
    name = build.__qualname__
    if _KEPT.get(name, (None,))[0] != model.key:
        _KEPT[name] = (model.key, build(model))
    return _KEPT[name][1]
