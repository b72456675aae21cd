"""Versioned output datasets with atomic commits, so readers never see a partial update.

Spark's overwrite modes can't guarantee this: they replace one table at a time, and a dynamic
overwrite leaves the old rows in place when the new result is empty. So an update only adds files::

    <dataset>/version=<v>/<partitions>/   the data files of the update
    manifest/week=<w>/version=<v>/        one row per updated slice, such as one day of a feed
    _versions/<v>                         reserves version number v for the update
    _commits/<n>.json                     publishes the update; created last, by a rename

The manifest is an ordinary append-only table, from which Spark selects each slice's latest entry.
Readers ignore the files of an interrupted update, and if two writers run concurrently, the later
commit fails. ``jobs.reclaim`` vacuums superseded files.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import DateType, StructType

from outagelens.plans.reuse import run_concurrently
from outagelens.session import get_parallelism
from outagelens.sources import small_files
from outagelens.sources.folders import Folder

MANIFEST = "manifest"

_COMMIT_PATH_TEMPLATE = "_commits/{:012d}.json"
_VERSION_PATH_TEMPLATE = "_versions/{:012d}"
_LISTING_RETRIES = 3


@dataclass(frozen=True)
class Store:
    """A directory of datasets that are updated atomically, in logical partitions called slices.

    ``keys`` are the non-null columns that identify a slice; every dataset has them. Files are
    clustered by the first key, which should be a date or have similarly low cardinality.
    ``folders`` maps each physically partitioned dataset to its partition columns. In the text
    format, a dataset's first column is the text and all others must be partition columns.

    Writing a file has a fixed overhead regardless of its size. So the datasets in ``pieces``, which
    have many small partitions, are distributed across tasks by count rather than by size. Each maps
    to a SQL expression that splits a very large partition into chunks of bounded size. They are
    written with ``small_files`` where possible.

    ``own_versions`` maps each version written through this instance to the directories it created.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    file_format: str = "parquet"
    pieces: Mapping[str, str] = field(default_factory=dict)
    own_versions: dict[int, set[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    def latest(self) -> "Edition | None":
        """Return the latest committed snapshot, or None before the first commit."""
        commit_id = self.root.count_numbered(_COMMIT_PATH_TEMPLATE)
        if not commit_id:
            return None
        return Edition(
            self,
            commit_id,
            **json.loads(self.root.read(_COMMIT_PATH_TEMPLATE.format(commit_id))),
        )

    def published(self) -> "Edition":
        """Return the latest committed snapshot, or raise FileNotFoundError if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path} yet.")
        return snapshot

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's committed rows. Use ``published`` to read several from one snapshot."""
        return self.published().read(dataset)

    def begin(self, batch_id: int | None = None) -> "Update":
        """Begin an update, associated with a streaming micro-batch if ``batch_id`` is given."""
        return Update(self, self.latest(), batch_id)

    @cached_property
    def root(self) -> Folder:
        """The store's root directory."""
        return Folder(self.spark, self.path)

    def week(self, slices: DataFrame) -> Column:
        """Return each slice's manifest partition, which is 0 unless the first key is a date."""
        is_date_key = slices.schema[self.keys[0]].dataType == DateType()
        return F.expr(
            f"unix_date({self.keys[0]}) div 7" if is_date_key else "0L"
        ).alias("week")

    def scan(self, dataset: str, schema: dict, versions: Sequence[int]) -> DataFrame:
        """Read the given versions of a dataset, committed or not, with a ``version`` column."""
        read_schema = StructType.fromJson(schema).add("version", "integer").toNullable()
        reader = self.spark.read
        if versions:
            reader = reader.option("basePath", f"{self.path}/{dataset}")
        paths = [f"{self.path}/{dataset}/version={version}" for version in versions]
        if self.file_format == "text":
            # Without any partition directories, the text reader would reject the declared schema.
            lines = _load_with_retry(partial(reader.text, paths))
            return lines.withColumnRenamed("value", read_schema.names[0]).to(
                read_schema
            )
        df = _load_with_retry(
            partial(reader.load, paths, self.file_format, read_schema)
        )
        return df.select(read_schema.names)


@dataclass(frozen=True)
class Edition:
    """A snapshot of a store as of one commit, isolated from later commits.

    It includes all versions up to its own, except those that were ``abandoned`` without a commit.
    """

    store: Store
    number: int
    version: int
    abandoned: Sequence[int]
    batch_id: int | None
    schemas: Mapping[str, dict]
    weeks: Collection[int] | None = None

    def around(self, slices: DataFrame) -> "Edition":
        """Prune the snapshot to the weeks of ``slices``, so read cost doesn't grow with history."""
        return replace(
            self, weeks=slices.agg(collect_set(self.store.week(slices))).first()[0]
        )

    @cached_property
    def notes(self) -> DataFrame:
        """The ``manifest`` entries, plus ``noted_in``, the version that wrote each entry."""
        subdirs = (
            [MANIFEST]
            if self.weeks is None
            else [f"{MANIFEST}/week={w}" for w in self.weeks]
        )
        paths = [
            f"{self.store.path}/{subdir}"
            for subdir in subdirs
            if self.store.root.has(subdir)
        ]
        # A concurrent vacuum may delete superseded entries during the read.
        reader = self.store.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        entries = reader.load(
            paths, "parquet", StructType.fromJson(self.schemas[MANIFEST])
        )
        entry_version = col("noted_in")
        entries = entries.filter(
            (entry_version <= self.version) & ~entry_version.isin(*self.abandoned)
        )
        if self.number > 1:
            last_overwrite = F.expr("max(if(adds, 0, noted_in))").over(
                Window.partitionBy(*self.store.keys)
            )
            entries = entries.withColumn("since", last_overwrite).filter(
                "noted_in >= since"
            )
        return entries.drop("adds", "since")

    @cached_property
    def manifest(self) -> DataFrame:
        """The active entries: slice keys, the data ``version`` they reference and any metadata."""
        return self.notes.drop("noted_in")

    def read(self, dataset: str, slices: DataFrame | None = None) -> DataFrame:
        """Read a dataset, or only the given ``slices``, skipping the files of other slices."""
        schema = self.schemas[dataset]
        keys = list(self.store.keys)
        if self.number == 1 and slices is None and self.weeks is None:
            return self.store.scan(dataset, schema, [self.version]).drop("version")

        if slices is None:
            entries = self.manifest
        else:
            pruned_snapshot = self.around(slices) if self.weeks is None else self
            entries = pruned_snapshot.manifest.join(slices, keys, "left_semi")
        # A version may also contain superseded partitions, which a vacuum can delete at any time.
        # So prune the scan to the active ones: one hash each, far smaller than its file listing.
        partition_cols = [
            name for name in self.store.folders.get(dataset, ()) if name in keys
        ]
        hash_expr = (
            f"xxhash64(concat_ws('/', {', '.join(['version', *partition_cols])}))"
        )
        agg_exprs = (f"collect_set({expr})" for expr in ("version", keys[0], hash_expr))
        versions, first_key_values, partition_hashes = entries.selectExpr(
            *agg_exprs
        ).first()
        df = self.store.scan(dataset, schema, versions)
        if partition_cols and partition_hashes:
            df = df.filter(f"{hash_expr} IN ({', '.join(map(str, partition_hashes))})")
        if slices is not None:
            df = df.filter(col(keys[0]).isin(first_key_values))
        active_rows = df.join(entries, [*keys, "version"], "left_semi")
        return active_rows.selectExpr(*df.columns).drop("version")


@dataclass
class Update:
    """A write transaction on a store. Nothing is visible to readers until it is committed."""

    store: Store
    previous: Edition | None
    batch_id: int | None
    schemas: dict[str, dict] = field(default_factory=dict)

    @cached_property
    def version(self) -> int:
        """This update's unique version number, reserved on first access."""
        version = self.store.root.count_numbered(_VERSION_PATH_TEMPLATE) + 1
        self.store.root.create(_VERSION_PATH_TEMPLATE.format(version), "")
        self.store.own_versions[version] = set()
        return version

    @property
    def is_replay(self) -> bool:
        """Whether this batch was committed before its stream stopped and must not be reapplied."""
        last_batch_id = self.previous.batch_id if self.previous else None
        return (
            None not in (last_batch_id, self.batch_id)
            and self.batch_id <= last_batch_id
        )

    def with_stored(self, df: DataFrame, dataset: str, slices: DataFrame) -> DataFrame:
        """Union ``df`` with the dataset's existing rows for ``slices``."""
        return (
            df.unionByName(self.previous.read(dataset, slices)) if self.previous else df
        )

    def write(
        self,
        datasets: Mapping[str, DataFrame],
        clustered: bool = False,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write datasets ahead of the commit, passing any ``options`` to the file writer.

        Set ``clustered`` to skip the shuffle when each task already holds only a few days.
        """
        write_dataset = partial(self._write, self.version, clustered, options or {})
        run_concurrently(
            self.store.spark,
            [partial(write_dataset, *item) for item in datasets.items()],
        )

    def written(self, dataset: str) -> DataFrame:
        """Read the rows that this update has written to a dataset."""
        return self.store.scan(dataset, self.schemas[dataset], [self.version]).drop(
            "version"
        )

    def replace(
        self, slices: DataFrame, datasets: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Overwrite ``slices`` with the datasets and commit, clearing slices with no new rows."""
        self.commit(slices, datasets or {}, adds=lit(False))

    def append(self, slices: DataFrame, datasets: Mapping[str, DataFrame]) -> None:
        """Append the datasets to ``slices`` and commit."""
        self.commit(slices, datasets, adds=lit(True))

    def commit(
        self, slices: DataFrame, datasets: Mapping[str, DataFrame], adds: Column
    ) -> None:
        """Commit the datasets, appending to slices where ``adds`` is true and overwriting the rest.

        ``slices`` has one row per slice, and its extra columns are stored as manifest metadata. A
        slice with a non-null ``version`` keeps referencing that version; only its metadata changes.
        """
        dataset_names = {*self.schemas, *datasets, MANIFEST}
        if self.previous and dataset_names not in (
            {MANIFEST},
            set(self.previous.schemas),
        ):
            raise ValueError(f"{self.store.path} holds the datasets of another job.")
        new_version = lit(self.version)
        data_version = (
            coalesce("version", new_version)
            if "version" in slices.columns
            else new_version
        )
        entries = slices.withColumns(
            {"version": data_version, "noted_in": new_version, "adds": adds}
        )
        run_concurrently(
            self.store.spark,
            [partial(self.write, datasets), partial(self._note, entries)],
        )

        parent = self.previous or Edition(self.store, 0, 0, [], None, {})
        commit = {
            "version": self.version,
            "abandoned": [*parent.abandoned, *range(parent.version + 1, self.version)],
            "batch_id": parent.batch_id if self.batch_id is None else self.batch_id,
            "schemas": {**parent.schemas, **self.schemas},
        }
        self.store.root.create(
            _COMMIT_PATH_TEMPLATE.format(parent.number + 1), json.dumps(commit)
        )

    def _write(
        self,
        version: int,
        clustered: bool,
        options: Mapping,
        dataset: str,
        df: DataFrame,
    ) -> None:
        self.schemas[dataset] = df.schema.jsonValue()
        partition_cols = self.store.folders.get(dataset, ())
        if split_expr := self.store.pieces.get(dataset):
            df = df.repartition(
                get_parallelism(self.store.spark), *partition_cols, F.expr(split_expr)
            )
            df = df.sortWithinPartitions(*partition_cols)
        elif not clustered:
            # Rebalancing yields few files per day, and splits a skewed day across many tasks.
            cluster_cols = partition_cols or self.store.keys[:1]
            df = df.hint("rebalance", *cluster_cols).sortWithinPartitions(*cluster_cols)
        version_dir = f"{dataset}/version={version}"
        if self.store.root.has(version_dir):
            raise FileExistsError(
                f"{self.store.path}/{version_dir} was made by someone else."
            )
        self.store.own_versions[version].add(version_dir)
        write_args = (
            f"{self.store.root.uri}/{version_dir}",
            partition_cols,
            self.store.file_format,
        )
        if split_expr and not options and small_files.can_write(df, *write_args):
            small_files.write(df, *write_args)
        else:
            writer = df.write.partitionBy(*partition_cols).options(**options)
            writer.save(f"{self.store.path}/{version_dir}", self.store.file_format)

    def _note(self, entries: DataFrame) -> None:
        """Append to the manifest via a staging directory, as Spark writers can't share a path."""
        self.schemas[MANIFEST] = entries.schema.jsonValue()
        staging_dir = Folder(
            self.store.spark, f"{self.store.path}/_staged/{self.version}"
        )
        weekly_entries = entries.select("*", self.store.week(entries)).hint(
            "rebalance", "week"
        )
        weekly_entries.write.parquet(staging_dir.uri, partitionBy="week")
        for week_dir in staging_dir.subfolders():
            version_dir = f"{MANIFEST}/{week_dir}/version={self.version}"
            staging_dir.move(week_dir, f"{self.store.path}/{version_dir}")
            self.store.own_versions[self.version].add(version_dir)
        staging_dir.remove()


def _load_with_retry(
    load: Callable[[], DataFrame], retries: int = _LISTING_RETRIES
) -> DataFrame:
    """Call ``load``, retrying if a vacuum deletes a superseded directory during file listing."""
    try:
        return load()
    except Py4JJavaError as error:
        if not retries or "FileNotFoundException" not in str(error):
            raise
        return _load_with_retry(load, retries - 1)
