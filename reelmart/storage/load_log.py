"""State that an incremental job persists between loads."""

import json

from reelmart.storage import filesystem
from reelmart.storage.warehouse import Warehouse


class LoadLog:
    """One small JSON record for each load, numbered from 1, in a folder of the warehouse."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._folder = warehouse.path(name)

    def last(self) -> int:
        """Return the number of the last committed load, or 0 if there is none."""
        return max(
            map(int, filesystem.list_committed_subfolders(self._spark, self._folder)),
            default=0,
        )

    def read(self, load: int) -> dict:
        """Return the load's record, or an empty dict for load 0."""
        return (
            json.loads(
                filesystem.read_text(self._spark, f"{self._folder}/{load}/load.json")
            )
            if load
            else {}
        )

    def write(self, load: int, record: dict) -> None:
        """Write and commit the load's record, overwriting any earlier attempt."""
        filesystem.write_text(
            self._spark,
            f"{self._folder}/{load}/load.json",
            json.dumps(record, sort_keys=True),
        )
        filesystem.write_text(self._spark, f"{self._folder}/{load}/_SUCCESS", "")
