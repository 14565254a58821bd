"""File sources and sinks: delimited text, partitioned tables, staged sets.

Readers take declared schemas (no inference). Writers never delete anything
but the partitions or folders they are asked to (over)write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Quotes inside quoted fields are doubled. A NULL is an empty field, an empty text is "".
_TEXT_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Stands for an empty field while reading, so that it is told from an empty text.
_NO_FIELD = "\x00"


def _text_reader(spark: SparkSession, sep: str, header: bool, line_breaks: bool) -> DataFrameReader:
    return (spark.read.options(**_TEXT_FORMAT).option("sep", sep).option("header", str(header).lower())
            .option("nullValue", _NO_FIELD).option("multiLine", str(line_breaks).lower()))


def read_delimited(spark: SparkSession, paths: dict[str, str], schema: T.StructType,
                   tag_column: str | None = None, sep: str = ",", header: bool = True,
                   line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read headed delimited files with a declared schema.

    Fields are read as text under the declared names and converted to the
    declared types with ``try_cast``, so a field that does not parse becomes
    NULL instead of failing the job or nulling its whole row; an empty field
    is NULL and ``""`` an empty text. Quoted fields may hold line breaks; a
    file is then read by one task, so pass ``line_breaks=False`` for huge
    files without any, which Spark can split. Windows line breaks inside a
    text may be read as plain ones. ``paths`` maps a tag (such as the sample set a file holds) to a
    path; with ``tag_column`` the tag is checked against that column.

    Returns ``(rows, failures)``: the typed rows, and one row per
    (tag, column) with the number of fields that failed to parse.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    frames = []
    for tag, path in paths.items():
        raw = _text_reader(spark, sep, header, line_breaks).schema(text_schema).csv(path)
        frames.append(raw.withColumn("_tag", F.lit(tag)))
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    typed = raw.select("_tag", *[
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields],
        *[(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
          .cast("int").alias(f"_bad_{i}") for i, f in enumerate(schema.fields)
          if not isinstance(f.dataType, T.StringType)])
    names = {f"_bad_{i}": f.name for i, f in enumerate(schema.fields)}
    bad_cols = [c for c in typed.columns if c.startswith("_bad_")]
    checks = [F.sum(c).alias(names[c]) for c in bad_cols]
    if tag_column:
        checks.append(F.count_if(~F.col(tag_column).eqNullSafe(F.col("_tag")))
                      .alias(f"{tag_column}_mismatch"))
    failures = typed.groupBy(F.col("_tag").alias("source")).agg(*checks)
    measured = [names[c] for c in bad_cols] + ([f"{tag_column}_mismatch"] if tag_column else [])
    if measured:
        failures = failures.unpivot(["source"], measured, "column", "failed")
    return typed.drop(*bad_cols, "_tag"), failures


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Append-or-replace by partition: only the partitions present in ``df``
    are overwritten (dynamic partition overwrite); others stay untouched.

    Rows are sorted by the partition column within each task, so each task
    writes one file per partition it holds without keeping many files open,
    and no single task has to take a whole (possibly huge) partition.
    """
    (df.sortWithinPartitions(partition_column).write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(partition_column).parquet(path))


def export_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Export as delimited text, NULL as an empty field and an empty text as
    ``""``. Texts with quotes, separators or line breaks are quoted. Tasks
    write files of their own, so a large export can be read in parallel."""
    (df.write.mode("overwrite").options(**_TEXT_FORMAT).option("sep", sep)
     .option("header", str(header).lower()).option("nullValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def read_export(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read an export back, every text as it was."""
    return _text_reader(spark, sep, header=False, line_breaks=True).option("lineSep", "\n").schema(schema).csv(path)


def stage_sets(df: DataFrame, set_column: str, root: str) -> None:
    """Write each set (a value of ``set_column``) as its own staged table,
    ``<root>/<set_column>=<value>``, in a single pass over ``df``."""
    df.write.mode("overwrite").partitionBy(set_column).parquet(root)


def reload_sets(spark: SparkSession, root: str, set_column: str, sets: list[str],
                schema: T.StructType) -> DataFrame:
    """Read the staged tables of ``sets`` back with the schema they were
    written with (the set column is restored from the table's folder)."""
    paths = [f"{root}/{set_column}={s}" for s in sets]
    return (spark.read.schema(schema).option("basePath", root).parquet(*paths)
            .select(*schema.fieldNames()))
