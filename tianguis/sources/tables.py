"""Access to the input tables in a data folder.

Each table is stored at ``<name>.parquet`` as a file, a folder of files or a published table.
The directory, the catalogue and the download can also be provided in their raw source formats.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tianguis.sources import schemas
from tianguis.sources.catalog import read_catalog_csv
from tianguis.sources.download_files import read_download_files
from tianguis.sources.files import Folder
from tianguis.sources.published import PublishedTable
from tianguis.sources.state_files import read_state_files
from tianguis.sources.store import DirectoryStore


@dataclass(frozen=True)
class Tables:
    """Lazy scans with explicit schemas, so that opening a plain table does not trigger a Spark job.

    The directory is read from ``directory_dir`` if it is set.
    """

    spark: SparkSession
    data_dir: str
    directory_dir: str | None = None

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.data_dir).has(name)

    def _scan(self, name: str, schema: str) -> DataFrame:
        path = f"{self.data_dir}/{name}.parquet"
        published = PublishedTable(self.spark, path)
        if Folder(self.spark, path).exists() and published.exists():
            return published.read().select(*StructType.fromDDL(schema).names)
        return self.spark.read.schema(schema).parquet(path)

    @property
    def directory(self) -> DataFrame:
        """The business directory, which searches prune to the states they need.

        Read from the folder's ``DirectoryStore`` if there is one, falling back to the ``establishments``
        table and then to the datasets in ``state_files``.
        """
        if self.directory_dir:
            return Tables(self.spark, self.directory_dir).directory
        store = DirectoryStore(self.spark, self.data_dir)
        if store.exists():
            return store.read().select(
                *StructType.fromDDL(schemas.ESTABLISHMENTS).names
            )
        if self._has("state_files") and not self._has("establishments.parquet"):
            return read_state_files(self.spark, f"{self.data_dir}/state_files")
        return self._scan("establishments", schemas.ESTABLISHMENTS)

    @property
    def catalog(self) -> DataFrame:
        """The postal catalogue with one row per settlement, or else the file ``postal_catalog.csv``."""
        if self._has("postal_catalog.csv") and not self._has("postal_catalog.parquet"):
            return read_catalog_csv(self.spark, f"{self.data_dir}/postal_catalog.csv")
        return self._scan("postal_catalog", schemas.POSTAL_CATALOG)

    @property
    def requests(self) -> DataFrame:
        """The saved search requests, as raw user input."""
        return self._scan("search_requests", schemas.SEARCH_REQUESTS)

    @property
    def log(self) -> DataFrame:
        """The website's request log."""
        return self._scan("search_log", schemas.SEARCH_LOG)

    @property
    def updates(self) -> DataFrame:
        """Openings, changes and closures not yet applied to the directory."""
        return self._scan("directory_updates", schemas.DIRECTORY_UPDATES)

    @property
    def download(self) -> DataFrame:
        """The numbered raw lines of a bulk edition covering some states. Falls back to ``download_files``."""
        if self._has("download_files") and not self._has("directory_download.parquet"):
            return read_download_files(self.spark, f"{self.data_dir}/download_files")
        return self._scan("directory_download", schemas.DIRECTORY_DOWNLOAD)
