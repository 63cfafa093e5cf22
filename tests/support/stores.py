"""Store test doubles that inject failures or track reads, for testing how jobs use stores."""

import shutil
from dataclasses import dataclass, field

from pyspark.sql import functions as F

from starloom.sources.stores import ParquetStore, get_partition_values


class CrashDuringSwapStore(ParquetStore):
    """A store that crashes mid-swap, after replacing one partition and deleting the next."""

    def _swap_partitions(self, table, df, partition_col):
        first, second, *_ = get_partition_values(df, partition_col)
        super()._swap_partitions(
            table, df.filter(F.col(partition_col) == first), partition_col
        )
        shutil.rmtree(self.path(f"{table}/{partition_col}={second}"))
        raise InterruptedError(table)


@dataclass(frozen=True)
class ReadTrackingStore(ParquetStore):
    """A store that records the input files of every DataFrame it returns."""

    offered: set[str] = field(default_factory=set)

    def read(self, table, schema=None):
        return self._noted(super().read(table, schema))

    def read_partitions(self, table, partition_col, values):
        return self._noted(super().read_partitions(table, partition_col, values))

    def partitions_read(self, table):
        """Return the names of the table's partitions that contain a recorded input file."""
        return {
            file.split("/")[-2]
            for file in self.offered
            if f"{self.path(table)}/" in file
        }

    def _noted(self, df):
        self.offered.update(df.inputFiles())
        return df
