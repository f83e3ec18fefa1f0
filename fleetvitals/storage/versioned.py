"""A versioned table that keeps its previous version readable during a full overwrite."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetvitals import schemas
from fleetvitals.storage import files
from fleetvitals.storage.tables import empty_dataframe, replace_part

_SLOTS = ("a", "b")
_MARKER = "_VERSION_"


class VersionedTable:
    """A table that alternates writes between two directories, committing each with a marker file.

    A new version can be derived from the previous one and retried after a failure, because the
    source directory is not overwritten until the following version.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._slots(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given), or an empty DataFrame if none."""
        if slot := self._latest_slot(before):
            return self.spark.read.schema(schemas.to_ddl(self.columns)).parquet(
                f"{self.path}/{slot}"
            )
        return empty_dataframe(self.spark, self.columns)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` and commit them as ``version``."""
        previous_slot = self._latest_slot(before=version)
        target_slot = next(slot for slot in _SLOTS if slot != previous_slot)
        replace_part(rows.selectExpr(*self.columns), self.path, target_slot)
        files.touch(self.spark, f"{self.path}/{target_slot}/{_MARKER}{version}")

    def _latest_slot(self, before: int | None) -> str | None:
        slot_by_version = self._slots()
        versions = [
            version for version in slot_by_version if before is None or version < before
        ]
        return slot_by_version[max(versions)] if versions else None

    def _slots(self) -> dict[int, str]:
        return {
            int(marker.removeprefix(_MARKER)): slot
            for slot in _SLOTS
            for marker in files.list_names(
                self.spark, f"{self.path}/{slot}", f"{_MARKER}*"
            )
        }
