"""Access to the decoded table as the stream's small files are compacted into larger ones."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetframe.operators.frames import DECODED_COLUMNS
from fleetframe.sources.tables import COMMIT
from fleetframe.sources.warehouse import DECODED_TABLE, Warehouse

HISTORY_TABLE = "frames_decoded_history"


class DecodedFiles:
    """Tracks compaction: commit n of ``history`` holds the stream files listed in commit n of the claims table."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._claims = warehouse.table(f"claims/{HISTORY_TABLE}")
        self.history = warehouse.table(HISTORY_TABLE)

    def _last_rewrite(self) -> int:
        return max(self.history.commits(), default=-1)

    def _files_after(self, commit_id: int) -> DataFrame:
        paths = pa.array(self._warehouse.read(DECODED_TABLE).inputFiles(), pa.string())
        files = self._warehouse.spark.createDataFrame(pa.table({"path": paths}))
        if commit_id < 0:
            return files
        return files.join(
            self._claims.history().filter(f"{COMMIT} <= {commit_id}"),
            "path",
            "left_anti",
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        schema = self._warehouse.read(DECODED_TABLE).select(*DECODED_COLUMNS).schema
        return self._warehouse.spark.read.schema(schema).parquet(
            *(unquote(row.path) for row in files.collect())
        )

    def claim_new(self) -> tuple[int, DataFrame]:
        """Claim files for the next compaction and return its commit id and rows. A retry gets the same files."""
        last_commit = self._last_rewrite()
        files = self._files_after(last_commit)
        self._claims.create(files.schema).commit(files, last_commit + 1)
        return last_commit + 1, self._rows_of(self._claims.read_commit(last_commit + 1))

    def read(self) -> DataFrame:
        """Read all decoded rows, combining the compacted history with files not yet compacted."""
        last_commit = self._last_rewrite()
        if last_commit < 0:
            return self._warehouse.read(DECODED_TABLE).select(*DECODED_COLUMNS)
        compacted = (
            self.history.history()
            .filter(f"{COMMIT} <= {last_commit}")
            .select(*DECODED_COLUMNS)
        )
        return compacted.union(self._rows_of(self._files_after(last_commit)))
