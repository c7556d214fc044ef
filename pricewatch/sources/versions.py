"""Versions of a stored table: small numbered JSON files that name the folders readers use.

Data folders are written first and never changed.  A version becomes visible when its
file is renamed into place, so readers see the old state or the new one, never a mixture,
and a writer that fails before that leaves everything as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Versions:
    """The versions in ``path``, for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest version; 0 and nothing before the first."""
        fs, folder = self._fs(self.path)
        found = fs.listStatus(folder) if fs.exists(folder) else []
        names = [f.getPath().getName() for f in found]
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return 0, {}
        return number, json.loads(self.spark.read.text(f"{self.path}/{number}.json", wholetext=True).first()[0])

    def publish(self, number: int, content: dict) -> None:
        """Make ``content`` version ``number``; fails if another writer was faster."""
        fs, draft = self._fs(f"{self.path}/.{number}-{uuid.uuid4().hex}")
        target = self._fs(f"{self.path}/{number}.json")[1]
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(content, ensure_ascii=False), "utf-8"))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"version {number} of {self.path} was written by another process")

    def remove(self, folder: str) -> None:
        """Remove a data folder that the calling object has written itself."""
        fs, path = self._fs(folder)
        fs.delete(path, True)
