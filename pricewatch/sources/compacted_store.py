"""A history store whose many small appends are merged into few files while it is in use.

Every append is a folder of its own under ``appends``.  Compaction writes the rows of new
appends to one part and publishes a version that lists the parts and the appends they cover.
Readers take the newest version and all finished appends that it does not cover.  Since no
folder is changed, a reader sees each row once, whether it starts before, during or after a
compaction, and appends never wait for one.

Covered appends stay on disk for readers that started earlier; ``covered`` lists them for
whoever cleans up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewatch.schemas import HISTORY, HISTORY_COLUMNS
from pricewatch.sources.history_store import HistoryStore, _exists, empty_history
from pricewatch.sources.versions import Versions


class CompactedHistoryStore(HistoryStore):
    """Price history in ``path``: any number of appends at a time, one compaction at a time."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.versions = Versions(spark, f"{path}/versions")

    def append(self, rows: DataFrame) -> None:
        """Append rows; they show when all are written."""
        rows.select(*HISTORY_COLUMNS).write.parquet(f"{self.path}/appends/{uuid.uuid4().hex}")

    def appended(self) -> list[DataFrame]:
        """A stream of the rows as they are appended."""
        if not _exists(self.spark, f"{self.path}/appends"):
            return []
        return [self.spark.readStream.schema(HISTORY).option("recursiveFileLookup", "true").parquet(f"{self.path}/appends")]

    def _finished(self) -> list[str]:
        fs, pattern = self.versions._fs(f"{self.path}/appends/*/_SUCCESS")
        return sorted(f.getPath().getParent().getName() for f in fs.globStatus(pattern) or [])

    def _state(self) -> tuple[int, list, list[str], list[str]]:
        """Number, parts (folder, rows) and covered appends of the newest version, and the appends it lacks."""
        number, now = self.versions.latest()  # before the appends: those covered by a newer one are still there
        covered = now.get("covers", [])
        return number, now.get("parts", []), covered, sorted(set(self._finished()) - set(covered))

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_history(self.spark)
        return self.spark.read.schema(HISTORY).parquet(*[f"{self.path}/{f}" for f in folders]).select(*HISTORY_COLUMNS)

    def read(self, markets=None) -> DataFrame:
        """All stored rows (of ``markets`` if given), as they are now."""
        _, parts, _, new = self._state()
        rows = self._rows([folder for folder, _ in parts] + [f"appends/{a}" for a in new])
        return rows if markets is None else rows.filter(F.col("market").isin(list(markets)))

    def covered(self) -> list[str]:
        """Folders of appends that readers of the newest version no longer need."""
        return [f"{self.path}/appends/{a}" for a in self._state()[2]]

    def compact(self) -> int:
        """Merge the appends that no version covers; returns their number.

        Earlier parts are merged again only while they are no larger than twice the rows after them,
        so the number of parts grows with the logarithm of the rows, and so does the work per row.
        The rows of a good lie together, for filters on goods.
        """
        number, parts, covered, new = self._state()
        if not new:
            return 0
        folders = [f"appends/{a}" for a in new]
        rows = self._rows(folders).count()  # from the files' footers
        while parts and parts[-1][1] <= 2 * rows:
            folder, more = parts[-1]
            parts, folders, rows = parts[:-1], [*folders, folder], rows + more
        target = f"parts/{number + 1}-{uuid.uuid4().hex}"
        (self._rows(folders).repartitionByRange("market", "good_id").sortWithinPartitions("market", "good_id")
         .write.parquet(f"{self.path}/{target}"))
        present = set(self._finished())  # appends that were cleaned up need no mention
        self.versions.publish(number + 1, {"parts": [*parts, [target, rows]], "covers": sorted({*covered, *new} & present)})
        return len(new)
