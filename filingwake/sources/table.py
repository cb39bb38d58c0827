"""A merge-on-read Parquet table written in atomic batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    max_by,
    nvl2,
    regexp_extract,
    year,
)
from pyspark.sql.types import StructType

from filingwake.operators.dedupe import filter_new_keys, first_per_key
from filingwake.operators.joins import attach
from filingwake.sources import files
from filingwake.sources.buckets import Buckets

INSERTS = ""
UPDATES = "/_updates"
SNAPSHOTS = "/_snapshots"

# Compact into a snapshot once this many update batches accumulate and they reach this fraction of the table's size.
UPDATES_PER_SNAPSHOT = 16
UPDATED_FRACTION_THRESHOLD = 0.25

# Clustered tables use small row groups, since readers skip data at the row group level.
ROW_GROUP_BYTES = 8 * 2**20

# Push down an IN filter for up to roughly this many clustering values; above that, use only a range filter.
MAX_IN_LIST_VALUES = 200

_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"


def file_batch_id() -> Column:
    """Extract each row's batch id from its file path when scanning a table's files."""
    return regexp_extract("_metadata.file_path", ".*/batch=([0-9]+)/", 1).cast("int")


@dataclass(frozen=True)
class Table:
    """A table that stores inserts in `batch=N` folders and updates in `_updates/batch=N` folders.

    All batches share one id sequence. Each batch is immutable and committed by a single rename, so an
    interrupted run never leaves a partial batch. Concurrent writers are not supported.

    `dated_by` partitions batches by that column's year. `clustered_by` sorts them by that column, so each row
    group holds few distinct values. `bucketed_by` buckets them by that column, so joins on it avoid a shuffle;
    the column must identify a row across all its updates. `row_id` tracks that column's high-water mark.
    `scope`, `file_numbers` and `until` restrict what is read; see `around`, `holding`
    and `before`.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    dated_by: str | None = None
    row_id: str | None = None
    clustered_by: str | None = None
    bucketed_by: str | None = None
    scope: Column | None = None
    file_numbers: Sequence[int] | None = None
    until: float = float("inf")

    @property
    def version(self) -> int:
        """The id that will be assigned to the next batch."""
        return max(self._batches(INSERTS) + self._batches(UPDATES), default=-1) + 1

    @property
    def highest_id(self) -> int | None:
        """An upper bound on the stored `row_id` values, or None if none has been recorded."""
        return files.get_latest_marker(self.spark, f"{self.path}/_ids")

    @property
    def buckets(self) -> Buckets | None:
        """The current bucket layout, if any, taken from the latest snapshot or else the first batch."""
        if not self.bucketed_by:
            return None
        snapshots = self._batches(SNAPSHOTS)
        base_path = (
            self._folder(SNAPSHOTS, snapshots[-1])
            if snapshots
            else self._folder(INSERTS, 0)
        )
        return Buckets.of(self.spark, self.bucketed_by, base_path)

    @property
    def stored_bytes(self) -> int:
        """The on-disk size of the current rows, excluding pending updates."""
        if not self.has_batches():
            return (
                files.size(self.spark, self.path)
                if files.exists(self.spark, self.path)
                else 0
            )
        snapshots, inserts, _ = self._current_batches()
        return self._size(SNAPSHOTS, snapshots) + self._size(INSERTS, inserts)

    def create_if_absent(
        self,
        get_initial_rows: Callable[[], DataFrame],
        like: "Table | None" = None,
        in_ranges: bool = False,
    ) -> "Table":
        """Initialize the table from `get_initial_rows()` if it has no batches, with buckets sized for `like`.

        Set `in_ranges` if the rows are already range-partitioned by year and `clustered_by`, to sort without a shuffle.
        """
        if not self.has_batches():
            if any(
                not name.startswith(("_", "."))
                for name in files.list_names(self.spark, self.path)
            ):
                raise FileExistsError(
                    f"{self.path} holds plain files; load into another folder to start a table."
                )
            self._write(
                get_initial_rows(),
                INSERTS,
                0,
                self._buckets_for(like or self),
                in_ranges,
            )
        return self

    def has_batches(self) -> bool:
        """Return whether the table is initialized. Plain Parquet files at its path are read-only."""
        return files.exists(self.spark, self._folder(INSERTS, 0))

    def has_updates(self) -> bool:
        """Return whether any row has ever been updated."""
        return bool(self._batches(UPDATES))

    def around(self, df: DataFrame) -> "Table":
        """Return a view pruned to the partitions and row groups that may contain the keys in `df`.

        All years are read if `df` lacks the `dated_by` column.
        """
        if not (self.dated_by and self.clustered_by):
            return self
        cluster_col = col(self.clustered_by)
        year_aggs = (
            [collect_set(year(self.dated_by))] if self.dated_by in df.columns else []
        )
        min_value, max_value, n_values, *years = df.agg(
            F.min(cluster_col),
            F.max(cluster_col),
            approx_count_distinct(cluster_col),
            *year_aggs,
        ).first()
        predicate = cluster_col.between(min_value, max_value)
        if years:
            predicate &= col("year").isin(*years)
        if n_values <= MAX_IN_LIST_VALUES:
            predicate &= cluster_col.isin(
                [min_value]
                if min_value == max_value
                else df.agg(collect_set(cluster_col)).first()[0]
            )
        return replace(self, scope=predicate)

    def holding(self, df: DataFrame) -> "Table":
        """Return a view of a bucketed table pruned to the files that match `df`, for joining with it.

        The lookup reads only the `bucketed_by` column, so text in the other files is never read.
        """
        if not (buckets := self.buckets):
            return self
        stored = self._scan_buckets(
            buckets, dict(zip((SNAPSHOTS, INSERTS, UPDATES), self._current_batches()))
        )
        matched = stored.selectExpr(buckets.column, f"{_FILE_ID_EXPR} AS file").join(
            df, buckets.column, "left_semi"
        )
        return replace(self, file_numbers=matched.agg(collect_set("file")).first()[0])

    def before(self, version: int) -> "Table":
        """Return a time travel view of the table as of `version`."""
        return replace(self, until=version)

    def read(self) -> DataFrame:
        """Read the current rows. Without pending updates this is a plain scan, and bucketed rows are never shuffled."""
        if not self.has_batches():
            return self.spark.read.schema(self.schema).parquet(self.path)
        snapshots, inserts, updates = self._current_batches()
        if self.scope is None and (buckets := self.buckets):
            df = self._scan_buckets(
                buckets, {SNAPSHOTS: snapshots, INSERTS: inserts}
            ).drop("batch")
            return (
                self._revised_in_place(
                    df, self._scan_buckets(buckets, {UPDATES: updates})
                )
                if updates
                else df
            )
        df = self._scan(INSERTS, inserts)
        if snapshots:
            df = df.union(self._scan(SNAPSHOTS, snapshots))
        return self._overlay(df, updates).drop("batch")

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table doesn't exist yet."""
        if files.exists(self.spark, self.path):
            return self.read()
        return self._conform(self.spark.range(0).limit(0))

    def changes(self, since: int) -> DataFrame:
        """Return the current rows inserted or updated from version `since` onward, without reading older batches."""
        inserted = self._scan(INSERTS, self._batches(INSERTS, since))
        return self._conform(self._overlay(inserted, self._batches(UPDATES, since)))

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of the rows in `df`, which may come from any of the table's batches."""
        if not (updates := self._batches(UPDATES)):
            return self._conform(df)
        updates_df = (
            self.around(df)
            ._scan(UPDATES, updates)
            .join(df, list(self.key), "left_semi")
        )
        return self._conform(self._last_per_key(updates_df)).union(
            self._conform(filter_new_keys(df, updates_df, self.key))
        )

    def replaced_by(self, revisions: DataFrame) -> DataFrame:
        """Return the previous version of each row in `revisions`, keeping the update's batch id in `revision`."""
        view = self.around(revisions)
        history = view._scan(INSERTS, self._batches(INSERTS)).union(
            view._scan(UPDATES, self._batches(UPDATES))
        )
        prior_versions = attach(
            history, revisions.select(*self.key, "revision"), self.key
        ).where("batch < revision")
        return self._last_per_key(prior_versions, "revision").drop("batch")

    def insert(self, df: DataFrame) -> None:
        """Append rows whose keys must not already exist in the table. Missing columns are filled with null.

        A table that has outgrown its buckets is compacted with a higher bucket count. It grows severalfold
        between these rewrites, so their total cost is little more than that of the last one.
        """
        buckets = self.buckets
        self._write(df, INSERTS, self.version, buckets)
        if buckets and buckets.are_outgrown(self.spark, self.stored_bytes):
            self.compact()

    def update(self, df: DataFrame) -> None:
        """Replace stored rows with the rows in `df` that have the same key."""
        self._write(df, UPDATES, self.version, self.buckets)
        *_, updates = self._current_batches()
        is_snapshot_due = len(updates) % UPDATES_PER_SNAPSHOT == 0
        if (
            is_snapshot_due
            and self._size(UPDATES, updates)
            >= UPDATED_FRACTION_THRESHOLD * self.stored_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot that supersedes all existing batches for later reads.

        A bucketed table is rebucketed to suit its current size.
        """
        snapshots, inserts, updates = self._current_batches()
        buckets = self._buckets_for(self)
        if len(snapshots + inserts + updates) > 1 or buckets != self.buckets:
            if not inserts + updates:
                # A snapshot reuses the id of its last batch. That id already has a snapshot, so add an empty batch.
                self._write(self.read().limit(0), INSERTS, self.version, self.buckets)
            self._write(self.read(), SNAPSHOTS, self.version - 1, buckets)

    def _buckets_for(self, like: "Table") -> Buckets | None:
        return (
            Buckets.sized_for(self.spark, self.bucketed_by, like.stored_bytes)
            if self.bucketed_by
            else None
        )

    def _folder(self, subdir: str, number: int) -> str:
        return f"{self.path}{subdir}/batch={number}"

    def _batches(self, subdir: str, since: int = 0) -> list[int]:
        names = [
            name
            for name in files.list_names(self.spark, self.path + subdir)
            if name.startswith("batch=")
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [batch_id for batch_id in batch_ids if since <= batch_id < self.until]

    def _current_batches(self) -> tuple[list[int], list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the inserts and updates after it."""
        snapshots = self._batches(SNAPSHOTS)[-1:]
        since = max(snapshots, default=-1) + 1
        return snapshots, self._batches(INSERTS, since), self._batches(UPDATES, since)

    def _size(self, subdir: str, batch_ids: Sequence[int]) -> int:
        return sum(
            files.size(self.spark, self._folder(subdir, batch_id))
            for batch_id in batch_ids
        )

    def _scan(self, subdir: str, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch int, year int").option(
            "basePath", self.path + subdir
        )
        df = reader.parquet(*[self._folder(subdir, batch_id) for batch_id in batch_ids])
        return (df if self.scope is None else df.where(self.scope)).drop("year")

    def _scan_buckets(
        self, buckets: Buckets, batches: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        """Read batches from several subfolders in one scan, because a union would lose the bucketing information."""
        paths = [
            f"{subdir}/batch={batch_id}".lstrip("/")
            for subdir, batch_ids in batches.items()
            for batch_id in batch_ids
        ]
        df = buckets.read(self.spark, f"{self.path}/{{{','.join(paths)}}}", self.schema)
        if self.file_numbers is not None:
            df = df.where(
                f"{_FILE_ID_EXPR} IN ({', '.join(map(str, self.file_numbers)) or 'NULL'})"
            )
        return df.withColumn("batch", file_batch_id())

    def _overlay(self, df: DataFrame, updates: Sequence[int]) -> DataFrame:
        if not updates:
            return df
        updates_df = self._scan(UPDATES, updates)
        latest_df = self._last_per_key(updates_df) if len(updates) > 1 else updates_df
        return latest_df.unionByName(filter_new_keys(df, updates_df, self.key))

    def _revised_in_place(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        value_columns = df.drop(self.bucketed_by).columns
        latest_aggs = [
            max_by(name, "batch").alias(f"new_{name}")
            for name in (*value_columns, "batch")
        ]
        joined = df.join(
            updates_df.groupBy(self.bucketed_by).agg(*latest_aggs).hint("merge"),
            self.bucketed_by,
            "left",
        )
        merged_columns = {
            name: nvl2("new_batch", f"new_{name}", name) for name in value_columns
        }
        return joined.withColumns(merged_columns).select(df.columns)

    def _last_per_key(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return first_per_key(
            df.withColumn("age", -col("batch")), [*self.key, *extra_keys], ["age"]
        ).drop("age")

    def _write(
        self,
        df: DataFrame,
        subdir: str,
        number: int,
        buckets: Buckets | None,
        in_ranges: bool = False,
    ) -> None:
        df = self._conform(df)
        partition_columns = {"year": year(self.dated_by)} if self.dated_by else {}
        sort_columns = [
            name for name in (self.clustered_by, self.dated_by, self.row_id) if name
        ]
        df = df.withColumns(partition_columns)

        def write_batch(staging_path: str) -> None:
            if buckets:
                buckets.write(df, staging_path, list(partition_columns), sort_columns)
            elif self.clustered_by:
                sort = df.sortWithinPartitions if in_ranges else df.orderBy
                writer = sort(*partition_columns, *sort_columns).write.option(
                    "parquet.block.size", ROW_GROUP_BYTES
                )
                writer.partitionBy(*partition_columns).parquet(staging_path)
            else:
                df.write.partitionBy(*partition_columns).parquet(staging_path)
            if self.row_id and subdir == INSERTS:
                max_id = (
                    self.spark.read.schema(self.schema)
                    .parquet(staging_path)
                    .agg(F.max(self.row_id))
                    .first()[0]
                )
                if max_id is not None:
                    files.mark(self.spark, f"{self.path}/_ids", max_id)

        files.write_atomically(
            self.spark, self._folder(subdir, number), write_batch, replace=False
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))
