"""A folder of Parquet parts that changes from one complete version to the next.

A version is a small file that names each part's folder. Publishing writes the changed parts
into new folders first and that file last, under its final name in one step. So readers always
find a complete state, and a writer that dies in between leaves the last version as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionlens.sources.tables import read_small_file, remove_folder, write_small_file

KEPT_VERSIONS = 10


class VersionedParts:
    """Named parts under ``root``, one writer at a time.

    Parts that a publish replaced stay readable for ``KEPT_VERSIONS`` further ones. Then they are
    removed, if this object wrote them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()
        self._replaced: list[list[str]] = []

    def versions(self) -> dict[int, str]:
        """The file of each version, by number."""
        names = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/*.json")
        found = names.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(names)
        files = sorted(status.getPath().toString() for status in found or [])
        return {int(file.rsplit("/", 1)[1].split("-")[0]): file for file in files}

    def parts(self, before: int | None = None) -> dict[str, str]:
        """The folder of each part in the latest version, or in the latest one below ``before``."""
        known = {v: file for v, file in self.versions().items() if before is None or v < before}
        return json.loads(read_small_file(self.spark, known[max(known)])) if known else {}

    def read(self, folders: list[str], schema: T.StructType | str) -> DataFrame:
        """The rows of the parts in ``folders``, none if there are none."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # the limit tells the optimizer that it is empty
        return self.spark.read.schema(schema).parquet(*folders)

    def new_folder(self) -> str:
        """A new place for the data of the next version."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, values: Iterable[int], *, order: str) -> dict[str, str]:
        """Write ``rows`` by their column ``part``, and name the new folder of each of its ``values``."""
        folder = self.new_folder()
        rows.repartitionByRange("part", order).write.partitionBy("part").parquet(folder)
        return {str(value): f"{folder}/part={value}" for value in values}

    def publish(self, version: int, changed: dict[str, str]) -> None:
        """Make ``version`` current: the parts of the version before it, with ``changed`` parts in their new folders."""
        before = self.parts(before=version)
        text = json.dumps(before | changed, indent=0, sort_keys=True)
        write_small_file(self.spark, f"{self.root}/versions/{version:015d}-{uuid.uuid4().hex}.json", text)
        self._written.update(changed.values())
        self._replaced.append([before[part] for part in changed if part in before])
        if len(self._replaced) > KEPT_VERSIONS:
            for folder in self._replaced.pop(0):
                if folder in self._written:
                    self._written.discard(folder)
                    remove_folder(self.spark, folder)
