"""CSV at the edges: typed reads of quoted multi-line files, folders of tables, raw landing, writes.

The dialect is fixed: comma separator, header row, double-quote quoting with doubled quotes
inside quoted fields, fields that may span lines, and an empty unquoted field for null.
Spark reads a multi-line CSV file in one task. Files larger than SPLIT_BYTES are therefore read by lines in many tasks,
and the lines of each record are joined again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.sources.sinks import path_exists

DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
SPLIT_BYTES = 128 << 20
# What a piece of a block is: the rest of a record that began in an earlier block, the header, a record, the start of a record.
_REST, _HEADER, _RECORD, _START = range(4)
_PIECES = "file string, block long, kind int, record string"


def _largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at `path`: a file, a folder of files or a pattern of such paths."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath) or []
    return max((status.getLen() for place in found for status in fs.listStatus(place.getPath())), default=0)


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record; lines of a block come in order, and `quoted` tells if it begins inside a field."""
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("kind", pa.int32()), ("record", pa.string())])
    place, kind, quoted, lines = None, _RECORD, False, []
    for batch in batches:
        found = []
        for file, block, begins_quoted, line in zip(*(column.to_pylist() for column in batch.columns)):
            if place != (file, block):
                if lines:
                    found.append((*place, _REST if kind == _REST else _START, "\n".join(lines)))
                place, quoted, lines = (file, block), begins_quoted, []
                kind = _REST if quoted else _HEADER if block == 0 else _RECORD
            if not lines and not quoted and line in ("", "\r"):
                continue
            lines.append(line)
            quoted ^= line.count('"') % 2 == 1
            if not quoted:
                found.append((*place, kind, "\n".join(lines)))
                kind, lines = _RECORD, []
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [()] * 4, schema)], schema=schema)
    if lines:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*place, _REST if kind == _REST else _START, "\n".join(lines)), schema)], schema=schema)


def _read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a header CSV, read in blocks by many tasks.

    A line break ends a record if an even number of quotes stands before it. So the quotes of each block are counted first.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    quotes = quotes.select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("quoted"))
    pieces = lines.join(F.broadcast(quotes), ["file", "block"]).select("file", "block", "quoted", "value").mapInArrow(_join_lines, _PIECES)
    # At most two pieces of a block belong to records that reach over its ends.
    cut = pieces.where(F.col("kind").isin(_REST, _START))
    number = F.count_if(F.col("kind") == _START).over(Window.partitionBy("file").orderBy("block", "kind"))
    joined = cut.withColumn("number", number).groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "kind", "record"))).alias("parts"))
    joined = joined.select(F.array_join("parts.record", "\n").alias("record"))
    records = pieces.where(F.col("kind") == _RECORD).select("record").union(joined)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv(F.regexp_replace("record", r"\r\z", ""), fields, {**DIALECT, "lineSep": "\n"}).alias("row")).select("row.*")


def read_text_csv(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Header CSV with every column as text, exactly as in the file."""
    df = spark.read.options(**DIALECT).csv(path)
    return _read_split(spark, path, df.schema) if _largest_file(spark, path) > split_bytes else df


def read_csv(spark: SparkSession, path: str, schema=None, null_values: Sequence[str] = ()) -> DataFrame:
    """Read header CSV; with `schema` the columns are typed by it, otherwise types are inferred, by one task a file."""
    reader = spark.read.options(**DIALECT)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(schema).csv(path)
        if _largest_file(spark, path) > SPLIT_BYTES:
            df = _read_split(spark, path, df.schema)
    for token in null_values:
        df = df.select(*[F.when(F.col(f"`{c}`").cast("string") == token, None).otherwise(F.col(f"`{c}`")).alias(c)
                         for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV, replacing the target folder; fields holding commas, quotes or line
    breaks are quoted with inner quotes doubled, and no blanks are trimmed."""
    (df.write.mode("overwrite").option("header", "true").option("sep", ",").option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """`{name: path}` of the `*.csv` files of a folder; a missing folder raises FileNotFoundError."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"folder does not exist: {folder}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(".csv") and not name.startswith((".", "_")):
            out[name[: -len(".csv")]] = status.getPath().toString()
    return dict(sorted(out.items()))


def read_table_dir(spark: SparkSession, folder: str, schema_of=None) -> dict[str, DataFrame]:
    """Every CSV file of a folder as a lazily read table named after the file."""
    return {name: read_csv(spark, path, schema_of(name) if schema_of else None)
            for name, path in list_csv_files(spark, folder).items()}


def table_dir_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file of a folder: table name, data rows and header fields (all columns as text)."""
    parts = []
    for name, path in list_csv_files(spark, folder).items():
        df = read_text_csv(spark, path)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw(spark: SparkSession, path: str, name: str, raw_root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Keep a source file in the raw zone under `name`, every column as text exactly as in the
    file, with the path it came from; landing the same name again replaces the copy.

    A file that was written in parts is a folder; its path is the source of all rows."""
    landed = read_text_csv(spark, path, split_bytes).withColumn("source_file", F.lit(path))
    target = f"{raw_root}/{name}"
    landed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
