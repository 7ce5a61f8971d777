"""Named tables stored under one root directory and queryable with Spark SQL."""

import re
from collections import Counter
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from newsdesk import filesystem
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.versioned import VersionedTable

DEFAULT_DATABASE = "newsdesk"


class Warehouse:
    """Tables stored under `root` and published in the catalog as `<database>.<name>`.

    The filesystem is the source of truth, so tables persist across sessions even without a
    metastore. If `database` is None, nothing is published.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = _normalize_identifier(database) if database else None
        self._own_folders: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, with no metastore entries."""
        return cls(spark, new_scratch_path(spark, "warehouse"), database=None)

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self._storage(name).read()

    def rebuild_table(
        self, df: DataFrame, name: str, check: Callable | None = None
    ) -> DataFrame:
        """Overwrite a table with `df` and read it back.

        The previous version stays current until the new one is fully written and `check` has
        run without raising.
        """
        folder = self._storage(name).replace(df, check)
        self._own_folders[folder] = name
        self.publish(name)
        return self.spark.read.schema(df.schema).parquet(folder)

    def version(self, name: str) -> int:
        """Return the number of completed rebuilds of a table."""
        return self._storage(name).version()

    def publish(self, name: str) -> None:
        """Create or update the catalog view that points to the table's current version."""
        if self.database:
            (folder,) = self._storage(name).current_folders()
            # Unlike a table, a view can change its location and schema atomically.
            location = unquote(filesystem.qualify_path(self.spark, folder)).replace(
                "`", "``"
            )
            view_definition = (
                f"{self.database}.{name} AS SELECT * FROM parquet.`{location}`"
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_definition}")
            self.spark.sql(f"ALTER VIEW {view_definition}")

    def replaced_folders(self) -> list[str]:
        """List the directories of superseded table versions, including those from other runs."""
        names = filesystem.list_names(self.spark, self.root)
        tables = (VersionedTable(self.spark, f"{self.root}/{name}") for name in names)
        return [folder for table in tables for folder in table.superseded_folders()]

    def free_replaced(self) -> Counter[str]:
        """Delete superseded versions written by this instance and return the count per table.

        DataFrames that still reference a deleted version will fail. Versions from earlier runs
        are never deleted here; use `replaced_folders` to apply a retention policy to them.
        """
        superseded = set(self.replaced_folders())
        deleted_counts = Counter()
        for folder in [path for path in self._own_folders if path in superseded]:
            filesystem.remove_registered_folder(self.spark, folder)
            deleted_counts[self._own_folders.pop(folder)] += 1
        return deleted_counts

    def _storage(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{_normalize_identifier(name)}")


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table or database name")
    return name.lower()
