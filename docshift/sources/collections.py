"""Document collections on shared storage.

A collection is a folder of committed versions. Each write goes to a new version folder,
``v-<number>-<id>``, numbered one above the last, whatever the clocks of its writers say; Spark's
output committer writes ``_SUCCESS`` into it only after every task has committed. Readers take the newest version that has ``_SUCCESS``, so a writer stopped part way
leaves nothing a reader can see, a rerun replaces the collection instead of appending to it, and
readers never observe a half-written version. Older versions stay until the writer that made them
removes them (``CollectionWriter.expire``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from docshift.sources import storage

SUCCESS = "_SUCCESS"


def new_version_name(spark: SparkSession, path: str) -> str:
    """A name that sorts after those of all versions under ``path``, finished or not."""
    last = max((int(n.split("-")[1]) for n in storage.list_names(spark, path) if n.startswith("v-")), default=0)
    return f"v-{last + 1:013d}-{uuid.uuid4().hex[:12]}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a collection, oldest first."""
    names = [n for n in storage.list_names(spark, path) if n.startswith("v-")]
    return [n for n in names if storage.exists(spark, f"{path}/{n}/{SUCCESS}")]


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def write_collection(df: DataFrame, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new committed version of the collection at ``path``; returns the
    version folder."""
    path = path.rstrip("/")
    target = f"{path}/{new_version_name(df.sparkSession, path)}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(target, partitionBy=list(partition_by) or None)
    return target


def read_collection(spark: SparkSession, path: str, schema: StructType | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of the collection at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


class CollectionWriter:
    """Writes whole copies of one collection and removes those that its own newer copies replace.

    Only versions that this writer made itself are ever removed, never what others left in the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.versions: list[str] = []

    def write(self, df: DataFrame, fmt: str = "parquet") -> str:
        """Write ``df`` as the newest version; returns its folder."""
        self.versions.append(write_collection(df, self.path, fmt))
        return self.versions[-1]

    def expire(self, keep: int = 1) -> list[str]:
        """Remove the data of all but the last ``keep`` versions written here; returns their folders.

        Newest means written last. The newest committed version of the collection always stays, and a
        second call finds nothing to remove. Readers that still use an old version need a larger ``keep``."""
        current = current_version(self.spark, self.path)
        outdated = [v for v in self.versions[: -max(keep, 1)] if v != current and storage.exists(self.spark, v)]
        for version in outdated:
            storage.remove(self.spark, version)
        return outdated


CORRUPT = "_corrupt_record"


def read_json_documents(spark: SparkSession, path: str, schema: StructType,
                        staging_path: str) -> tuple[DataFrame, DataFrame]:
    """Read line-delimited JSON documents with a declared schema, never inferring one.

    Returns ``(documents, rejected)``: the lines that parse against the schema, and the raw text
    of those that do not, so that bad input is counted apart instead of turning into nulls.
    Decimals keep their exact cents, an empty list stays ``[]`` and a missing field reads as null.
    The text is parsed once into a committed table under ``staging_path``, from which both
    outputs are read, so the files are scanned once however the outputs are used.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(with_corrupt)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .json(path))
    write_collection(raw, staging_path)
    parsed = read_collection(spark, staging_path)
    documents = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return documents, rejected
