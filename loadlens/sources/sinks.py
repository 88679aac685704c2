"""Table sinks: versioned Parquet tables that are never overwritten in place.

A *versioned table* is a folder holding ``v=<id>`` sub-folders.  A run writes
a new version next to the one it read, checks it, and only then publishes it
with a marker file.  Readers take the latest published version, so a job that
dies half-way leaves the published table untouched, and a rerun writes a fresh
version of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens import settings


def open_folder(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path on it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = open_folder(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = open_folder(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


class VersionedTable:
    """A Parquet table whose readers see only its latest published version.

    Versions are named by sortable run ids (UTC time first).  Publishing adds
    an empty marker file under ``_published``; nothing is ever deleted or
    overwritten, so a reader and a writer never touch the same files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self, origin: str | None = None) -> str | None:
        """The latest published version, or the latest of those published with this ``origin``."""
        folder = f"_origins/{origin}" if origin else "_published"
        names = sorted(n for n in list_names(self.spark, f"{self.root}/{folder}") if not n.startswith("."))
        return names[-1] if names else None

    def current_path(self, origin: str | None = None) -> str | None:
        v = self.current_version(origin)
        return f"{self.root}/v={v}" if v else None

    def read(self, origin: str | None = None) -> DataFrame | None:
        path = self.current_path(origin)
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, version: str, partition_by=None) -> str:
        """Write ``df`` as a new, unpublished ``version`` and return its path."""
        path = f"{self.root}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, version: str, origin: str | None = None) -> None:
        """Let readers see a version; ``origin`` is a short name of the inputs and settings that it was built from."""
        touch(self.spark, f"{self.root}/_published/{version}")
        if origin:
            touch(self.spark, f"{self.root}/_origins/{origin}/{version}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that several consumers share one run of its plan.

    Compressed Parquet columns take a small part of the space of a ``checkpoint()``, which stores plain rows.
    """
    path = f"{settings.checkpoint_root(df.sparkSession)}/loadlens-kept/{name}-{settings.run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Latest published version of table ``name``; raises when there is none."""
    root = root or settings.warehouse_root(spark)
    df = VersionedTable(spark, f"{root}/{name}").read()
    if df is None:
        raise LookupError(f"no version of {name} is published in {root}")
    return df


def write_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                version: str | None = None, check=None, origin: str | None = None) -> DataFrame:
    """Fully rebuild table ``name`` as a new version, optionally check it, publish it and read it back.

    ``check`` receives the written DataFrame and raises to stop publication.
    Reading back from storage cuts the lineage for every later consumer.
    """
    root = root or settings.warehouse_root(spark)
    table = VersionedTable(spark, f"{root}/{name}")
    version = version or settings.run_id()
    path = table.write(df, version)
    written = spark.read.parquet(path)
    if check is not None:
        check(written)
    table.publish(version, origin)
    return written
