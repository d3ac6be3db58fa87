"""Job output storage: Parquet and CSV directories on a file system shared by all executors."""

from rankfold.storage.scratch import materialize, scratch_folder, scratch_scope
from rankfold.storage.table import StoredTable, Workspace

__all__ = ["StoredTable", "Workspace", "materialize", "scratch_folder", "scratch_scope"]
