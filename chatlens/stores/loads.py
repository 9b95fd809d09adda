"""Plain Parquet tables with atomic, idempotent loads.

Each load is written to its own directory, ``load_no=<n>/load_id=<name>``, and is committed by Spark's
``_SUCCESS`` marker: an interrupted load leaves the table unchanged, and a repeated one is skipped. A compaction
is a load with a manifest of the files it replaces, so the same marker commits the replacement. A table supports
one writer at a time, and a query started before a compaction may need to be rerun.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlens.operators.joins import prepare_semi_join_keys
from chatlens.operators.ordering import top_n_per_group
from chatlens.sources import files
from chatlens.workspace import cached

DELETED_COLUMN = "deleted"
# Writes are partitioned by this column when it is present.
PARTITION_COLUMN = "part"
TABLE_BUCKETS_KEY = "spark.chatlens.tableBuckets"
DEFAULT_BUCKETS = 16

_COMPACTION_SUFFIX = "+compaction"
_MANIFEST_FILE = "_replaces.json"
_LOAD_FOLDER_PATTERN = re.compile(r".*/load_no=(\d+)/load_id=([^/]+)")
# Load directories written by this process. Cleanup is restricted to these loads.
_written_by_this_process: set[str] = set()


class Load(NamedTuple):
    number: int
    name: str
    path: str


class DataFile(NamedTuple):
    """A Parquet file in a load. ``name`` is its path relative to the load directory."""

    load: Load
    name: str
    size: int

    @property
    def part(self) -> str | None:
        return self.name.rpartition("/")[0].removeprefix(f"{PARTITION_COLUMN}=") or None

    @property
    def path(self) -> str:
        return f"{self.load.path}/{self.name}"


class AppendTable:
    """An append-only table. With an explicit ``schema``, it can be read before its first load."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema: StructType | str | None = schema
        self._listed: dict[Load, list[DataFile]] = {}
        self.refresh()

    def refresh(self) -> None:
        """Reload the table's metadata from storage to pick up another writer's commits."""
        load_dirs = files.matching(self.spark, f"{self.path}/load_no=*")
        self.next_number = 1 + max(
            (int(path.rpartition("=")[2]) for path in load_dirs), default=0
        )
        markers = (
            files.matching(self.spark, f"{self.path}/load_no=*/load_id=*/_SUCCESS")
            if load_dirs
            else []
        )
        matches = [_LOAD_FOLDER_PATTERN.match(marker) for marker in markers]
        self.loads = sorted(
            self._load(int(match[1]), unquote(match[2])) for match in matches
        )
        self._known, self._replaced = {load.name for load in self.loads}, set()
        if compactions := [
            load for load in self.loads if load.name == _COMPACTION_SUFFIX
        ]:
            manifest = json.loads(
                files.read_text(
                    self.spark,
                    f"{self._folder(compactions[-1].number)}/{_MANIFEST_FILE}",
                )
            )
            self._known.update(manifest["loads"])
            self._replaced.update(map(tuple, manifest["files"]))

    def has(self, load_id: str | int) -> bool:
        return str(load_id) in self._known

    def append(self, load_id: str | int, df: DataFrame) -> None:
        """Append ``df`` unless ``load_id`` has already been committed."""
        if str(load_id) == _COMPACTION_SUFFIX:
            raise ValueError(f"The load id {_COMPACTION_SUFFIX!r} is reserved.")
        if not self.has(load_id):
            self._write(str(load_id), df)

    def read(self, load_id: str | int | None = None) -> DataFrame:
        """Read all committed loads, or only the uncompacted rows of ``load_id``."""
        if not (self.loads or self._schema):
            raise LookupError(f"Nothing has been loaded into {self.path}.")
        loads = [
            load for load in self.loads if load_id is None or load.name == str(load_id)
        ]
        return self.read_files(self.data_files(loads))

    def read_files(self, data_files: Sequence[DataFile]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        if data_files:
            return reader.parquet(*(file.path for file in data_files))
        return reader.parquet(*(file.path for file in self.data_files()[:1])).limit(0)

    def data_files(self, loads: Sequence[Load] | None = None) -> list[DataFile]:
        """List the active data files, optionally restricted to ``loads``."""
        all_files = (
            file
            for load in (self.loads if loads is None else loads)
            for file in self._files_of(load)
        )
        return [
            file
            for file in all_files
            if (file.load.number, file.name) not in self._replaced
        ]

    def replaced_files(self) -> list[DataFile]:
        """List obsolete files that remain in storage because another process wrote them."""
        all_files = (file for load in self.loads for file in self._files_of(load))
        return [
            file
            for file in all_files
            if (file.load.number, file.name) in self._replaced
        ]

    def replace(self, old_files: Sequence[DataFile], df: DataFrame) -> None:
        """Atomically replace ``old_files`` with ``df``, then delete the replaced files written by this process."""
        replaced = {
            (file.load.number, file.name)
            for file in (*self.replaced_files(), *old_files)
        }
        manifest = json.dumps({"loads": sorted(self._known), "files": sorted(replaced)})
        files.write_text(
            self.spark, f"{self._folder(self.next_number)}/{_MANIFEST_FILE}", manifest
        )
        self._write(_COMPACTION_SUFFIX, df)
        self._replaced = replaced
        for load in {file.load for file in self.replaced_files()}:
            self._free(load)

    def discard(self, obsolete_files: Sequence[DataFile]) -> None:
        """Delete obsolete files, skipping any that this process didn't write."""
        for file in obsolete_files:
            if file.load.path in _written_by_this_process:
                self._delete(file.path)
                self._listed.pop(file.load, None)

    def _free(self, load: Load) -> None:
        """Discard a load's replaced files, and its directory if no active files remain."""
        active_files = set(self.data_files([load]))
        self.discard(
            [file for file in self._files_of(load) if file not in active_files]
        )
        if not active_files and load.path in _written_by_this_process:
            parent_dir = self._folder(load.number)
            is_shared = len(files.matching(self.spark, f"{parent_dir}/load_id=*")) > 1
            self._delete(load.path if is_shared else parent_dir)
            self.loads.remove(load)
            _written_by_this_process.remove(load.path)

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)

    def _folder(self, load_number: int) -> str:
        return f"{self.path}/load_no={load_number}"

    def _load(self, load_number: int, load_id: str) -> Load:
        return Load(
            load_number,
            load_id,
            f"{self._folder(load_number)}/load_id={quote(load_id, safe='+')}",
        )

    def _files_of(self, load: Load) -> list[DataFile]:
        if load not in self._listed:
            self._listed[load] = [
                DataFile(load, "/".join(path.split("/")[-depth:]), size)
                for depth, pattern in enumerate(
                    ("*.parquet", f"{PARTITION_COLUMN}=*/*.parquet"), start=1
                )
                for path, size in files.sizes(
                    self.spark, f"{load.path}/{pattern}"
                ).items()
            ]
        return self._listed[load]

    def _write(self, load_id: str, df: DataFrame) -> None:
        load = self._load(self.next_number, load_id)
        self.next_number += 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            load.path,
            partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None,
        )
        _written_by_this_process.add(load.path)
        self.loads.append(load)
        self._known.add(load_id)
        self._schema = self._schema or StructType(
            [field for field in df.schema if field.name != PARTITION_COLUMN]
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Key columns must not be null.

    Each load stores only changed rows, and reads select the latest version of each key. Rows are hash-bucketed
    by ``bucket_by``, a subset of the key columns, so a merge reads only the affected buckets. A bucket is
    compacted independently once it spans more than ``snapshot_every`` loads. The bucket count is taken from
    ``spark.chatlens.tableBuckets`` when the first rows are written. Files are sorted by ``sort_by``, so filters
    on those columns can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._sort_by = list(sort_by)
        self._schema = StructType.fromDDL(schema)
        self._changes = AppendTable(
            spark, path, f"{schema}, {DELETED_COLUMN} boolean, version int"
        )
        self._snapshot_every = snapshot_every

    def has(self, load_id: str | int) -> bool:
        return self._changes.has(load_id)

    def read(
        self,
        lookup_df: DataFrame | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that the rows of ``lookup_df`` hash to.

        ``prefilter`` filters the stored versions before deduplication to reduce the shuffle. If it keeps a
        version of a row, it must also keep all later versions.
        """
        data_files = self._changes.data_files()
        if data_files and lookup_df is not None:
            buckets = {
                bucket
                for (bucket,) in lookup_df.select(self._bucket()).distinct().collect()
            }
            data_files = [file for file in data_files if file.part in buckets]
        return self._current(data_files, prefilter).select(self._schema.names)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``df`` on the ``bucket_by`` columns. ``df`` should be cached."""
        join_keys = self._bucket_by
        return self.read(
            df,
            lambda existing: existing.join(
                prepare_semi_join_keys(df.select(join_keys)), join_keys, "left_semi"
            ),
        )

    def upsert(self, load_id: str | int, df: DataFrame) -> None:
        """Upsert one row per key. A row with ``deleted`` set to true is a tombstone that deletes its key."""
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        version = F.lit(self._changes.next_number).alias("version")
        changes = df.select(
            *map(self._typed, self._schema.names),
            is_deleted.alias(DELETED_COLUMN),
            version,
        )
        self._changes.append(load_id, self._in_buckets(changes))

        data_files = self._changes.data_files()
        loads_by_bucket = defaultdict(set)
        for file in data_files:
            loads_by_bucket[file.part].add(file.load)
        if files_to_compact := [
            file
            for file in data_files
            if len(loads_by_bucket[file.part]) > self._snapshot_every
        ]:
            self._changes.replace(
                files_to_compact, self._in_buckets(self._current(files_to_compact))
            )

    def merge(
        self,
        load_id: str | int,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing, incoming)``, where ``existing`` is the result of ``matching(incoming)``."""
        if not self.has(load_id):
            # The first load needs no lookup, so its rows are evaluated only once and needn't be cached.
            with cached(incoming) if self._changes.data_files() else nullcontext():
                self.upsert(load_id, merge_fn(self.matching(incoming), incoming))

    def _typed(self, column_name: str) -> Column:
        return F.col(column_name).cast(self._schema[column_name].dataType)

    def _bucket(self) -> Column:
        """Return each row's bucket name, such as ``3of16``, which encodes the bucket count for later writers."""
        data_files = self._changes.data_files()
        num_buckets = (
            data_files[0].part.split("of")[1]
            if data_files
            else self.spark.conf.get(TABLE_BUCKETS_KEY, str(DEFAULT_BUCKETS))
        )
        bucket_id = F.pmod(
            F.xxhash64(*map(self._typed, self._bucket_by)), F.lit(int(num_buckets))
        )
        return F.concat(bucket_id.cast("string"), F.lit(f"of{num_buckets}"))

    def _in_buckets(self, changes: DataFrame) -> DataFrame:
        # Rebalancing avoids small files while still splitting a bucket that is too large for one task.
        rebalanced = changes.withColumn(PARTITION_COLUMN, self._bucket()).hint(
            "rebalance", PARTITION_COLUMN
        )
        return rebalanced.sortWithinPartitions(PARTITION_COLUMN, *self._sort_by)

    def _current(
        self,
        data_files: Sequence[DataFile],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        changes = self._changes.read_files(data_files)
        if data_files and prefilter:
            changes = prefilter(changes)
        if len({file.load for file in data_files}) > 1:
            changes = top_n_per_group(changes, self.keys, [F.desc("version")], 1).drop(
                "place"
            )
        return changes.filter(~F.col(DELETED_COLUMN))
