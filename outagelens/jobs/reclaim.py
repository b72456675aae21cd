"""Vacuum superseded output after a grace period that lets its readers finish.

Only data written by the current run is ever deleted: the folders that a store instance created
for its ``own_versions``, or their subfolders. Folders left by earlier runs are reported by
``list_expired_folders`` for the owner of the output to delete.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
)

from outagelens.plans.reuse import materialize
from outagelens.sources import files
from outagelens.sources.folders import Folder
from outagelens.sources.listing import (
    list_files_by_subfolder,
    create_path_df,
    repartition_folders,
    subfolders,
)
from outagelens.sources.store import MANIFEST, Edition, Store

# How long an edition stays readable after it has been superseded.
GRACE_PERIOD = timedelta(minutes=15)


class StoreVacuum:
    """Periodically vacuums a store that a job or stream refreshes repeatedly."""

    def __init__(self, store: Store, grace: timedelta = GRACE_PERIOD):
        self._store, self._grace = store, grace
        self._waiting: deque[tuple[datetime, Edition]] = deque()
        self._seen = self._swept = 0

    def sweep(self, now: datetime) -> DataFrame | None:
        """Delete data superseded at least one grace period ago. Call this after each refresh.

        Returns the deleted folders as ``vacuum_expired_folders`` does, or None if no vacuum was due.
        """
        if (latest := self._store.latest()) and latest.version > self._seen:
            self._waiting.append((now + self._grace, latest))
            self._seen = latest.version
        oldest_in_use = None
        while self._waiting and self._waiting[0][0] <= now:
            _, oldest_in_use = self._waiting.popleft()
        if oldest_in_use is None or oldest_in_use.number == 1:
            return None
        deleted = vacuum_expired_folders(oldest_in_use, since=self._swept)
        self._swept = oldest_in_use.version
        return deleted


def vacuum_expired_folders(edition: Edition, since: int = 0) -> DataFrame:
    """Delete this store instance's folders that neither this edition nor a later one references.

    Earlier editions must have no remaining readers. Only the weeks written after version ``since``
    are scanned. Returns each deleted ``folder``, with the schema of ``list_stored_folders``.
    """
    store = edition.store
    root = edition.store.root.uri
    owned = {
        version: paths
        for version, paths in store.own_versions.items()
        if version <= edition.version
    }
    affected_weeks = _get_affected_weeks(
        *(paths for version, paths in owned.items() if version > since)
    )
    candidates = {
        version: paths
        for version, paths in owned.items()
        if version > since or _get_affected_weeks(paths) & affected_weeks
    }
    edition = replace(edition, weeks=_get_affected_weeks(*candidates.values()))

    base_paths = create_path_df(
        store.spark,
        [f"{root}/{path}" for paths in candidates.values() for path in paths],
    )
    folders = materialize(_classify_folders(edition, base_paths))
    expired = folders.filter("NOT is_read")

    def delete_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["path"].to_pylist():
                files.remove_folder(folder)
            yield batch

    repartition_folders(expired.selectExpr("folder AS path")).mapInArrow(
        delete_folders, "path string"
    ).count()
    referenced_versions = edition.notes.select(
        explode(array("version", "noted_in")).alias("number")
    )
    for version in (
        candidates.keys() - referenced_versions.agg(collect_set("number")).first()[0]
    ):
        for path in store.own_versions.pop(version):
            Folder(store.spark, f"{root}/{path}").remove()
    return expired


def list_stored_folders(edition: Edition, only: Sequence[str] = ()) -> DataFrame:
    """List each ``folder`` on disk up to the edition's version, regardless of its writer.

    Each row has the ``dataset``, ``version``, ``partition`` values and ``bytes``. ``is_read`` tells
    whether the edition references the folder. ``only`` limits the listing to the named datasets.
    """
    root = edition.store.root.uri
    names = only or edition.schemas
    dataset_paths = create_path_df(
        edition.store.spark, [f"{root}/{name}" for name in names]
    )
    return _classify_folders(edition, subfolders(dataset_paths))


def list_expired_folders(store: Store) -> DataFrame:
    """List each ``folder`` and its ``bytes`` that can be deleted once old editions have no readers."""
    return (
        list_stored_folders(store.published())
        .filter("NOT is_read")
        .select("folder", "bytes")
    )


def _get_affected_weeks(*version_paths: set[str]) -> set[int]:
    """Return the weeks that the given versions wrote to, parsed from their manifest paths."""
    matches = (
        re.match(rf"{MANIFEST}/week=(-?\d+)/", path)
        for paths in version_paths
        for path in paths
    )
    return {int(match[1]) for match in matches if match}


def _classify_folders(edition: Edition, base_paths: DataFrame) -> DataFrame:
    """List the folders under ``base_paths``, with the schema of ``list_stored_folders``."""
    store = edition.store
    manifest_entries = edition.notes
    # Spark escapes other types in partition paths, so only these keys can identify folders here.
    unescaped_keys = [
        key
        for key in store.keys
        if dict(manifest_entries.dtypes)[key] in ("date", "int", "bigint")
    ]
    partition_columns = {
        dataset: [
            "version",
            *takewhile(unescaped_keys.__contains__, store.folders.get(dataset, ())),
        ]
        for dataset in edition.schemas
    } | {MANIFEST: ["week", "version"]}

    def build_path_expr(dataset: str) -> str:
        source_columns = {"version": "noted_in"} if dataset == MANIFEST else {}
        parts = (
            f"'/{name}=', {source_columns.get(name, name)}"
            for name in partition_columns[dataset]
        )
        return f"concat('{dataset}', {', '.join(parts)})"

    paths_expr = (
        f"explode(array({', '.join(map(build_path_expr, partition_columns))})) AS place"
    )
    referenced_paths = (
        manifest_entries.select("*", store.week(manifest_entries))
        .selectExpr(paths_expr, "true AS is_read")
        .distinct()
    )

    root = f"{store.root.uri}/"
    path_pattern = "|".join(
        name + "".join(f"/{column}=[^/]+" for column in partition_columns[name])
        for name in partition_columns
    )
    relative_path = substr("path", length(lit(root)) + 1)
    return (
        list_files_by_subfolder(base_paths)
        .groupBy(regexp_extract(relative_path, f"^({path_pattern})/", 1).alias("place"))
        .agg(F.sum("size_bytes").alias("bytes"))
        .join(referenced_paths, "place", "left")
        .withColumn("partition", expr("str_to_map(place, '/', '=')"))
        .select(
            concat(lit(root), "place").alias("folder"),
            substring_index("place", "/", 1).alias("dataset"),
            expr("try_cast(partition.version AS int) AS version"),
            "partition",
            "bytes",
            isnotnull("is_read").alias("is_read"),
        )
        .filter(col("version") <= edition.version)
    )
