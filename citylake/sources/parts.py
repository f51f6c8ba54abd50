"""Tables made of immutable parts, with a log of commits that names the parts of each version.

A commit is one small file that lists the folders of a version. It appears as a
whole or not at all, so readers see complete versions only, keep the one they
opened, and can open earlier ones by number. A write replaces the parts it
affects and leaves the folders of the others as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders written by this process, the only ones that it may remove again.
_written: set[str] = set()
PART = "__part"


@dataclass(frozen=True)
class Version:
    """One committed state: the folder and row count of each part, and the deliveries it holds."""

    number: int = 0
    schema: str = ""
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


@dataclass(frozen=True)
class Staged:
    """Parts that are written but not committed."""

    schema: str
    parts: dict[str, tuple[str, int]]


class PartTable:
    """A table under ``path``; ``key`` names the column whose values are its parts (none: one part).

    The key is meant for days, months and the like: few values, in plain characters.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        log = self._path(f"{self.path}/_commits")
        self._fs = log.getFileSystem(conf)
        self._files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def versions(self) -> list[int]:
        """Numbers of the versions that can be read, in order."""
        found = self._fs.globStatus(self._path(f"{self.path}/_commits/*.json")) or []
        return sorted(int(status.getPath().getName().removesuffix(".json")) for status in found)

    def version(self, number: int | None = None) -> Version:
        """A version by its number; without one the latest, which is empty before the first commit."""
        numbers = self.versions()
        if number is None and not numbers:
            return Version()
        stream = self._fs.open(self._path(self._commit_file(numbers[-1] if number is None else number)))
        try:
            found = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        parts = {label: (folder, rows) for label, (folder, rows) in found["parts"].items()}
        return Version(found["number"], found["schema"], parts, tuple(found["deliveries"]))

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:012d}.json"

    def read(self, version: Version | None = None, labels: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of a version (the latest if none is given), or of some of its parts; None before the first commit."""
        version = version or self.version()
        if not version.number:
            return None
        schema = T.StructType.fromJson(json.loads(version.schema))
        wanted = version.parts if labels is None else {label: version.parts[label] for label in labels if label in version.parts}
        folders = sorted({folder for folder, _ in wanted.values()})
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def stage(self, df: DataFrame, order: Iterable[str | Column] = ()) -> Staged:
        """Write rows as new parts, each sorted by ``order``, without showing them to readers."""
        folder = f"{self.path}/parts-{uuid.uuid4().hex}"
        label = F.coalesce(F.col(self.key).cast("string"), F.lit("none")) if self.key else F.lit("all")
        rows = df.withColumn(PART, label)
        if self.key or order:
            # By range, so that each task writes few parts and a common one is spread.
            rows = rows.repartitionByRange(PART, *order).sortWithinPartitions(PART, *order)
        rows.write.partitionBy(PART).parquet(folder)
        _written.add(folder)
        # The parts' values stand in the folder names, so counting reads no column.
        found = self.spark.read.schema(f"{PART} string").parquet(folder)
        counts = {row[PART]: row["count"] for row in found.groupBy(PART).count().collect()}
        return Staged(df.schema.json(), {label: (f"{folder}/{PART}={label}", count) for label, count in counts.items()})

    def staged_rows(self, staged: Staged) -> DataFrame:
        """The rows of parts that aren't committed yet."""
        return self.read(Version(1, staged.schema, staged.parts))

    def commit(self, change: Callable[[Version], Version]) -> Version:
        """Publish what ``change`` makes of the latest version; repeated on it if another writer was first."""
        while True:
            before = self.version()
            after = change(before)
            content = {"number": before.number + 1, "schema": after.schema, "parts": after.parts, "deliveries": after.deliveries}
            draft = f"{self.path}/_commits/{uuid.uuid4().hex}.draft"
            stream = self._fs.create(self._path(draft), False)
            stream.write(json.dumps(content).encode())
            stream.close()
            # Without an option to overwrite, only one writer gets the next number.
            options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
            try:
                self._files.rename(self._path(draft), self._path(self._commit_file(before.number + 1)), options)
                return self.version(before.number + 1)
            except Exception:
                self._fs.delete(self._path(draft), False)
                if before.number + 1 not in self.versions():
                    raise

    def replace(self, staged: Staged, labels: Iterable[str] | None = None, delivery: str | None = None) -> Version:
        """Commit staged parts in place of those with ``labels`` (all if None); other parts stay."""
        gone = None if labels is None else set(labels)

        def change(before: Version) -> Version:
            kept = {} if gone is None else {label: part for label, part in before.parts.items() if label not in gone}
            return Version(0, staged.schema, kept | staged.parts, _with(before.deliveries, delivery))

        return self.commit(change)

    def append(self, staged: Staged, delivery: str) -> Version:
        """Add staged parts beside the present ones, once for each delivery."""

        def change(before: Version) -> Version:
            if delivery in before.deliveries:
                return before
            added = {f"{delivery}/{label}": part for label, part in staged.parts.items()}
            return Version(0, staged.schema, before.parts | added, _with(before.deliveries, delivery))

        return self.commit(change)

    def remove_versions(self, keep: Iterable[int]) -> list[int]:
        """Forget all versions but ``keep`` and the latest, and delete folders that none of these needs.

        Only folders written by this process are deleted; others are left to whoever
        wrote them. Readers of a forgotten version must have finished.
        """
        numbers = self.versions()
        kept = {*keep, *numbers[-1:]}
        needed = {folder for number in numbers if number in kept for folder, _ in self.version(number).parts.values()}
        forgotten = [number for number in numbers if number not in kept]
        unneeded = {folder for number in forgotten for folder, _ in self.version(number).parts.values()} - needed
        for number in forgotten:
            self._fs.delete(self._path(self._commit_file(number)), False)
        for folder in unneeded:
            if folder.rsplit("/", 1)[0] in _written:
                self._fs.delete(self._path(folder), True)
        return forgotten


def _with(deliveries: tuple[str, ...], delivery: str | None) -> tuple[str, ...]:
    return deliveries if delivery is None or delivery in deliveries else (*deliveries, delivery)


def key_changes(before: DataFrame | None, after: DataFrame, keys: list[str], ignore: Iterable[str] = ()) -> DataFrame:
    """One row: how many keys are only in ``after`` (added), only in ``before`` (removed), or differ (changed).

    Columns named in ``ignore`` don't count as a difference, and null equals null.
    """
    before = after.limit(0) if before is None else before
    others = [c for c in after.columns if c not in {*keys, *ignore}]
    row = F.struct(F.lit(0).alias("present"), *others)
    both = before.select(*keys, row.alias("old"), F.lit(None).alias("new")).unionByName(after.select(*keys, F.lit(None).alias("old"), row.alias("new")))
    count = lambda condition: F.count(F.when(condition, 1))
    old, new = F.col("old"), F.col("new")
    return both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).agg(
        count(old.isNull()).alias("added"),
        count(new.isNull()).alias("removed"),
        count(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
    )
