"""Groups of tables that change by whole versions.

Every run writes its rows to new folders of its own, ``<root>/<table>/run=<run>``, and
changes none that exist.  A version is one small file that lists the folders each table
consists of.  It appears in a single step when the run is complete, so readers see the
tables before the run or after it, never a mixture, and a run that stopped leaves nothing
visible.  Appending costs only the new rows, and replacing a partition only that partition.

Of two runs that started from the same version, one is published first.  The other gets
:class:`VersionConflict` and has to look at the new version before it tries again.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlake.session import TABLE_OPTIONS
from martlake.sources.sinks import gathered


class VersionConflict(Exception):
    """Raised when another run has published its version first."""


@dataclass(frozen=True)
class StoredTable:
    """Schema of a table and the folders that hold its rows, relative to the group's folder."""

    schema: dict
    folders: tuple[str, ...]

    def only(self, partitions: list[str]) -> StoredTable:
        """The rows in ``partitions`` (such as ``month=202401``)."""
        wanted = set(partitions)
        return StoredTable(self.schema, tuple(f for f in self.folders if f.rsplit("/", 1)[-1] in wanted))

    def plus(self, new: StoredTable) -> StoredTable:
        """This table with the rows of ``new`` appended."""
        return StoredTable(self.schema, self.folders + new.folders)

    def replacing(self, new: StoredTable, partitions: list[str]) -> StoredTable:
        """This table with its ``partitions`` replaced by the rows of ``new``."""
        gone = set(partitions)
        kept = tuple(f for f in self.folders if f.rsplit("/", 1)[-1] not in gone)
        return StoredTable(self.schema, kept + new.folders)


@dataclass(frozen=True)
class Version:
    """One published state of a group of tables; number 0 is the empty one before any run.

    ``notes`` are a few numbers about the tables that runs hand on to the next.
    """

    number: int = 0
    run: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


def _file(spark: SparkSession, path: str):
    """Hadoop's file context and path for ``path``, on whatever storage it names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, target


def write_run(df: DataFrame, root: str, name: str, run: str, partition_by: str | None = None) -> StoredTable:
    """Write ``df`` as rows of table ``name`` that belong to ``run``; an unfinished attempt is replaced.

    The rows are invisible until a version that lists them is published.
    """
    spark, folder = df.sparkSession, f"{name}/run={run}"
    schema = json.loads(df.schema.json())
    if partition_by is None:
        df.write.mode("overwrite").options(**TABLE_OPTIONS).parquet(f"{root}/{folder}")
        return StoredTable(schema, (folder,))
    gathered(df, partition_by).write.mode("overwrite").options(**TABLE_OPTIONS).partitionBy(partition_by).parquet(f"{root}/{folder}")
    files, path = _file(spark, f"{root}/{folder}")
    parts = sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory())
    return StoredTable(schema, tuple(f"{folder}/{part}" for part in parts if part.startswith(f"{partition_by}=")))


def stored_run(spark: SparkSession, root: str, name: str, run: str) -> StoredTable:
    """The unpartitioned rows of table ``name`` that ``run`` has written."""
    folder = f"{name}/run={run}"
    return StoredTable(json.loads(spark.read.parquet(f"{root}/{folder}").schema.json()), (folder,))


def read_stored(spark: SparkSession, root: str, name: str, table: StoredTable) -> DataFrame:
    """The rows of ``table``; a filter on its partition column reads only the folders that match."""
    schema = T.StructType.fromJson(table.schema)
    if not table.folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{folder}" for folder in table.folders]
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*paths).select(schema.names)


def _version_name(number: int) -> str:
    return f"{number:012d}.json"


def read_version(spark: SparkSession, root: str, number: int) -> Version:
    """The version with this number."""
    if number == 0:
        return Version()
    files, path = _file(spark, f"{root}/_versions/{_version_name(number)}")
    stream = files.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    stored = json.loads(text)
    tables = {name: StoredTable(t["schema"], tuple(t["folders"])) for name, t in stored["tables"].items()}
    return Version(number, stored["run"], tables, stored["notes"])


def latest_version(spark: SparkSession, root: str) -> Version:
    """The version published last."""
    files, path = _file(spark, f"{root}/_versions")
    if not files.exists(path):
        return Version()
    names = [s.getPath().getName() for s in files.listStatus(path)]
    return read_version(spark, root, max((int(n[:-5]) for n in names if n.endswith(".json") and n[0] != "."), default=0))


def version_of_run(spark: SparkSession, root: str, run: str) -> Version | None:
    """The version that ``run`` published, if it has; the latest versions are looked at first."""
    version = latest_version(spark, root)
    while version.number and version.run != run:
        version = read_version(spark, root, version.number - 1)
    return version if version.number else None


def publish(spark: SparkSession, root: str, base: Version, run: str, changed: dict[str, StoredTable],
            notes: dict[str, int] | None = None) -> Version:
    """Publish ``base`` with its ``changed`` tables and ``notes`` as the next version."""
    version = Version(base.number + 1, run, {**base.tables, **changed}, {**base.notes, **(notes or {})})
    content = {"run": run, "notes": version.notes, "tables": {n: {"schema": t.schema, "folders": t.folders} for n, t in version.tables.items()}}
    files, draft = _file(spark, f"{root}/_versions/.{run}.draft")
    stream = files.create(draft, True)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    _, final = _file(spark, f"{root}/_versions/{_version_name(version.number)}")
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, final, never_replace)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        raise VersionConflict(f"version {version.number} of {root} was published by another run") from error
    return version


def run_once(spark: SparkSession, root: str, run: str, write: Callable[[Version], dict[str, StoredTable]]) -> Version:
    """The version that ``run`` publishes, made by ``write`` from the latest one unless it exists.

    If another run is published in the meantime, ``write`` is called again with its version.
    """
    while True:
        done = version_of_run(spark, root, run)
        if done:
            return done
        base = latest_version(spark, root)
        try:
            return publish(spark, root, base, run, write(base))
        except VersionConflict:
            continue
