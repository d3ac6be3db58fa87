"""Output tables with atomic, manifest-based commits.

Spark writes each result to a new directory, ``data/write=<id>``. A small JSON manifest is committed
under ``manifests/`` only after the write succeeds. It records the write directory of each partition,
the inputs and options used to build the table (``recipe``), and metadata such as feature names
(``notes``). Readers use the latest manifest, so a failed job leaves the previous snapshot intact and
a merge can run concurrently with reads. Files are never overwritten or deleted. Only one application
may write to a table at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, is_dataclass, replace
from pathlib import PurePath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankfold.functions.names import quote_identifier
from rankfold.storage.files import Folder
from rankfold.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

_FORMAT_OPTIONS = {
    "parquet": {},
    # Names must round-trip exactly, including surrounding whitespace, quotes and line breaks.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _to_json(value: Any) -> str:
    return json.dumps(
        value,
        indent=1,
        default=lambda item: asdict(item) if is_dataclass(item) else str(item),
    )


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. ``partitions`` maps each partition path to the write directory that contains it."""

    stamp: str
    schema: dict
    partition_by: list[str]
    sort_by: list[str]
    partitions: dict[str, str]
    recipe: dict
    notes: dict

    def folders(self) -> list[str]:
        return [
            f"data/{write_dir}/{part}".rstrip("/")
            for part, write_dir in sorted(self.partitions.items())
        ]


class StoredTable:
    """A Parquet or CSV table with atomic writes."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._lock = threading.RLock()
        self._version = max(
            (
                int(PurePath(name).stem)
                for name in self._folder.matching("manifests/*.json")
            ),
            default=0,
        )
        self._loaded: tuple[int, Manifest | None] = (0, None)

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def stamp(self) -> str:
        """The snapshot ID, which changes on every commit. Downstream tables include it in their ``recipe``."""
        return self._require().stamp

    @property
    def recipe(self) -> dict:
        return self._require().recipe

    @property
    def notes(self) -> dict:
        return self._require().notes

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self._newest() is not None

    def is_complete(self) -> bool:
        """Return whether the table and all write directories referenced by its latest manifest exist."""
        manifest = self._newest()
        return manifest is not None and all(
            self._folder.exists(f"data/{write_dir}")
            for write_dir in set(manifest.partitions.values())
        )

    def was_made_by(self, recipe: Mapping[str, Any]) -> bool:
        """Return whether the table is complete and was built from exactly these inputs and options."""
        return self.is_complete() and self.recipe == json.loads(_to_json(recipe))

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for use by external tools."""
        return [f"{self.path}/{name}" for name in self._require().folders()]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted write directories. Only delete them while no job is running."""
        active_dirs = {
            f"data/{write_dir}" for write_dir in self._require().partitions.values()
        }
        return [
            f"{self.path}/{name}"
            for name in self._folder.matching("data/*")
            if name not in active_dirs
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on partition columns use partition pruning."""
        manifest = self._require()
        schema = StructType.fromJson(manifest.schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .options(**_FORMAT_OPTIONS[self._format])
        )
        if manifest.partition_by and manifest.partitions:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.load([f"{self.path}/{name}" for name in manifest.folders()])
        return df.selectExpr(*map(quote_identifier, schema.names))

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        recipe: Mapping[str, Any] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Replace the table's contents with ``df``, sorting each file by ``sort_by``.

        ``rebalance`` reduces the number of files per partition while splitting skewed partitions.
        Disable it to avoid the shuffle if each task already holds rows for only a few partitions.
        """
        layout = list(partition_by), list(sort_by)
        partitions = self._save(df, *layout, rebalance)
        self._publish(
            Manifest(
                "",
                df.schema.jsonValue(),
                *layout,
                partitions,
                recipe or {},
                notes or {},
            )
        )
        return self

    def start_empty(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        recipe: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Commit an empty snapshot to be populated by :meth:`replace_partitions`."""
        self._publish(
            Manifest(
                "", schema.jsonValue(), list(partition_by), [], {}, recipe or {}, {}
            )
        )
        return self

    def write_unless_current(
        self,
        recipe: Mapping[str, Any],
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Build and write the table, unless it is already complete and was built with the same ``recipe``."""
        if self.was_made_by(recipe):
            log.info("Reusing %s", self.path)
            return self
        return self.write(build_fn(), partition_by=partition_by, recipe=recipe)

    def replace_partitions(
        self,
        df: DataFrame | None,
        *,
        rebalance: bool = True,
        drop: Iterable[str] = (),
        recipe: Mapping[str, Any] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Replace only the partitions present in ``df``, as in a dynamic partition overwrite.

        The same commit removes the partitions listed in ``drop`` and merges ``notes`` into the table metadata.
        """
        manifest = self._require()
        new_parts = {}
        if df is not None:
            columns = StructType.fromJson(manifest.schema).names
            aligned_df = df.selectExpr(*map(quote_identifier, columns))
            new_parts = self._save(
                aligned_df, manifest.partition_by, manifest.sort_by, rebalance
            )
        dropped = set(drop)
        with self._lock:
            manifest = self._require()
            retained_parts = {
                part: write_dir
                for part, write_dir in manifest.partitions.items()
                if part not in dropped
            }
            self._publish(
                replace(
                    manifest,
                    partitions=retained_parts | new_parts,
                    recipe=manifest.recipe if recipe is None else recipe,
                    notes={**manifest.notes, **(notes or {})},
                )
            )
        return self

    def _save(
        self,
        df: DataFrame,
        partition_by: list[str],
        sort_by: list[str],
        rebalance: bool,
    ) -> dict[str, str]:
        if partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        write_dir = f"write=w{uuid.uuid4().hex}"
        writer = df.write.format(self._format).options(**_FORMAT_OPTIONS[self._format])
        writer.save(f"{self.path}/data/{write_dir}", partitionBy=partition_by or None)
        if not partition_by:
            return {"": write_dir}
        pattern = "/".join(f"{column}=*" for column in partition_by)
        return {
            name.split("/", 2)[2]: write_dir
            for name in self._folder.matching(f"data/{write_dir}/{pattern}")
        }

    def _publish(self, manifest: Manifest) -> None:
        manifest_json = _to_json(replace(manifest, stamp=uuid.uuid4().hex))
        with self._lock:
            self._newest()
            self._folder.publish_text(_manifest_name(self._version + 1), manifest_json)

    def _newest(self) -> Manifest | None:
        with self._lock:
            while self._folder.exists(_manifest_name(self._version + 1)):
                self._version += 1
            if self._loaded[0] != self._version:
                manifest_json = self._folder.read_text(_manifest_name(self._version))
                self._loaded = (self._version, Manifest(**json.loads(manifest_json)))
            return self._loaded[1]

    def _require(self) -> Manifest:
        manifest = self._newest()
        if manifest is None:
            raise FileNotFoundError(f"No complete table is stored at {self.path}")
        return manifest


def _manifest_name(version: int) -> str:
    return f"manifests/{version:08d}.json"


class Workspace:
    """The output directory of a run. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark)

    def table(self, name: str, file_format: str = "parquet") -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", file_format)

    def subfolder(self, name: str) -> Workspace:
        return Workspace(self.spark, f"{self.path}/{name}")
