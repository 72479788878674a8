"""File readers and writers.  Paths are any Hadoop-compatible URI."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import work_dir


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = False,
             schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read delimited text.

    * ``schema`` given: columns bind by position under that schema (a
      ``StructType`` or DDL text such as ``"date STRING, delay INT"``).
    * ``infer``: one extra pass over the data picks column types.
    * otherwise every column is text; without a header columns are ``_c0``, ``_c1``...
    """
    reader = spark.read.options(header=str(header).lower(), **options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              corrupt_column: str | None = None, **options: str) -> DataFrame:
    """Read JSON lines, under a declared schema or by inference.

    With ``corrupt_column`` the schema gains that text column; a line that does
    not parse gives nulls in the declared columns and its text in that column.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        if corrupt_column:
            if isinstance(schema, str):
                schema = f"{schema}, {corrupt_column} STRING"
            else:
                schema = StructType(schema.fields).add(corrupt_column, "string")
            reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.schema(schema)
    return reader.json(path)


def write(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
          codec: str | None = None, header: bool | None = None,
          partition_by: Sequence[str] | None = None, **options: str) -> str:
    """Write ``df`` in ``fmt`` (parquet, json, csv, text); returns ``path``.

    ``mode`` is a Spark save mode: ``overwrite`` replaces an earlier copy,
    ``errorifexists`` fails when the target exists.
    """
    writer = df.write.mode(mode).format(fmt)
    if codec:
        writer = writer.option("compression", codec)
    if header is not None:
        writer = writer.option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":  # text keeps its leading and trailing spaces
        options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **options}
    writer.options(**options).save(path)
    return path


def stored(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back with the same columns and types, also when it has no rows.

    With ``partition_by``, rows of one folder are gathered first, and large folders are
    split again, so the number of files follows the data and not the number of tasks.
    """
    if partition_by:
        write(df.hint("rebalance", *partition_by), path, partition_by=partition_by)
    else:
        write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def file_system(spark: SparkSession, folder: str):
    """(function from text to path, file system) of the storage that holds ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def gathered(df: DataFrame, folder: str) -> DataFrame:
    """``df`` in one partition, read from a Parquet copy in ``folder``.

    All tasks write the copy.  Its encoded columns are about a third of the size that the
    rows have in a shuffle, and that is what the one task has to read.
    """
    return stored(df, folder).coalesce(1)


def compact(df: DataFrame, path: str, n: int = 1, fmt: str = "csv", **write_options) -> str:
    """Rewrite ``df`` as exactly ``n`` data files.

    The upstream stages stay parallel, and only the final write runs in ``n`` tasks; a plain
    ``coalesce`` would pull the whole upstream into them.  A single file is written from
    a Parquet copy (see :func:`gathered`), which is removed afterwards.
    """
    if n > 1:
        return write(df.repartition(n), path, fmt, **write_options)
    folder = work_dir(df.sparkSession, "gathered")
    to_path, storage = file_system(df.sparkSession, folder)
    try:
        return write(gathered(df, folder), path, fmt, **write_options)
    finally:
        storage.delete(to_path(folder), True)


def convert(df: DataFrame, targets: Mapping[str, Mapping[str, object]]) -> dict[str, str]:
    """Write one input to several targets ``{path: {"fmt": ..., "codec": ..., ...}}``.

    The input is persisted for the duration so it is read and parsed once, not
    once per target.
    """
    df = df.persist()
    try:
        return {path: write(df, path, **dict(spec)) for path, spec in targets.items()}
    finally:
        df.unpersist()


def list_objects(spark: SparkSession, root: str, base_url: str) -> DataFrame:
    """List the files under ``root`` as stored objects: object_key (path below
    ``root``), url (``base_url`` + key, unencoded), size_bytes and last_modified.

    Only file metadata is read: the ``binaryFile`` source skips the content
    column when it is not selected.
    """
    files_df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                .select("path", "length", "modificationTime"))
    root_uri = files_df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    key = F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?" + _regex_quote(root_uri) + "/", "")
    return files_df.select(key.alias("object_key"), F.concat(F.lit(base_url), key).alias("url"),
                           F.col("length").alias("size_bytes"),
                           F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def _regex_quote(text: str) -> str:
    import re

    return re.escape(text)
