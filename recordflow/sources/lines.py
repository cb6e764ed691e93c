"""Reading landing lines: raw text files or a table of already-split lines."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import hadoop_fs

# Schema of a table of landing lines: one row per line of a landing file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_ts", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def spread(df: DataFrame, bytes_per_task: int = 1 << 20, max_partitions: int | None = None) -> DataFrame:
    """Spread rows over more tasks before CPU-heavy parsing when the scan is too narrow.

    A scan is as wide as its splits: one gzip file, or one Parquet row
    group, is read by one task however large it is.  Parsing JSON costs far
    more than moving the raw text, so a scan with fewer tasks than its size
    warrants (about one task per ``bytes_per_task`` of input, at most
    ``max_partitions``, default ``spark.default.parallelism``) is
    redistributed round-robin.  A wide scan is left alone and costs no
    shuffle; a small table is not shattered into thousands of tiny tasks.
    """
    limit = max_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    want = max(1, min(limit, -(-size // bytes_per_task)))
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines that hold their ``_block`` (where a part of a file begins) and ``_row`` in scan order.

    Only one count per block is brought into order, so a large file needs no task of its own.
    """
    blocks = lines.groupBy("path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(starts, ["path", "_block"]).select(
        "path", "file_ts", (F.col("_row") + F.col("_shift") + 1).alias("line_no"), "value")


def _scan(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Lines with where they stand: (path, file_ts, _block, _row, value)."""
    return reader.option("lineSep", "\n").text(paths).select(
        _plain_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_ts"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def _plain_path(uri: Column) -> Column:
    """A file's path as its owner wrote it, from a URI or from a link made by :func:`_linked`."""
    target = F.regexp_extract(uri, r"^viewfs://[^/]+/([0-9a-f]+)", 1)
    written = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(target != "", F.decode(F.unhex(target), "UTF-8")).otherwise(written)


def _is_hidden(path: str) -> bool:
    """Whether Spark's listing of files leaves this one out because of its name."""
    name = path.rpartition("/")[2]
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


def _linked(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan files whose names Spark would skip, through links that have plain names.

    The links live in a view of the file system that only this read knows;
    nothing is copied or renamed.  A link is named for its target, so each
    line still tells which file it is from.
    """
    view, reader, links = f"v{uuid.uuid4().hex}", spark.read, []
    for path in paths:
        _, dot, kind = path.rpartition(".")  # tells the reader how the file is compressed
        link = f"/{path.encode().hex()}" + (dot + kind if kind.isalnum() else "")
        target = hadoop_fs(spark, path)[1].toUri().toString()
        reader = reader.option(f"fs.viewfs.mounttable.{view}.link.{link}", target)
        links.append(f"viewfs://{view}{link}")
    return _scan(reader, links)


def glob_escape(text: str) -> str:
    """``text`` as a glob that matches only itself."""
    return re.sub(r"([][{}*?\\])", r"\\\1", text)


def files_with_times(spark: SparkSession, glob: str, names: str = "*") -> list[tuple[str, dt.datetime]]:
    """Path and modification time (UTC) of all files that match ``glob`` and have such ``names``; folders are left out."""
    fs, pattern = hadoop_fs(spark, glob)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(pattern, jvm.org.apache.hadoop.fs.GlobFilter(names)) or []
    at = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)
    return [(f.getPath().toString(), at(f.getModificationTime())) for f in found if f.isFile()]


def matching_files(spark: SparkSession, glob: str) -> list[str]:
    """Paths of all files that match ``glob``, whatever their names."""
    return [path for path, _ in files_with_times(spark, glob)]


def _hidden_files(spark: SparkSession, glob: str) -> list[str]:
    """Paths of the files that match ``glob`` and that Spark's own listing leaves out."""
    return [path for path, _ in files_with_times(spark, glob, "{[_.]*,*._COPYING_}") if _is_hidden(path)]


def read_lines(spark: SparkSession, glob: str, numbered: bool = False) -> DataFrame:
    """Read every line of the text files matching ``glob``.

    Lines are split on LF only, so a lone carriage return stays inside its
    line, and blank lines are kept (unlike the JSON reader, which skips
    them).  Compressed files are decoded by extension.  Files whose names
    begin with a dot or an underscore count like any other; a matching folder
    stands for the files in it that Spark reads.  Returns ``path``,
    ``file_ts`` (modification time) and ``value``, and with ``numbered`` also
    ``line_no``, counted from 1 in each file; that reads the files twice.
    """
    lines, hidden = _scan(spark.read, glob), _hidden_files(spark, glob)
    if hidden:
        lines = lines.unionByName(_linked(spark, hidden))
    return _numbered(lines) if numbered else spread(lines.select("path", "file_ts", "value"))


def read_files(spark: SparkSession, paths: list[str], numbered: bool = False) -> DataFrame:
    """Read every line of the text files at ``paths``, as :func:`read_lines` does."""
    hidden = [p for p in paths if _is_hidden(p)]
    plain = [glob_escape(p) for p in paths if not _is_hidden(p)]
    parts = [_scan(spark.read, plain)] * bool(plain) + [_linked(spark, hidden)] * bool(hidden)
    if not parts:
        return spark.createDataFrame([], LINE_SCHEMA).select("path", "file_ts", *["line_no"] * numbered, "value")
    lines = reduce(DataFrame.unionByName, parts)
    return _numbered(lines) if numbered else spread(lines.select("path", "file_ts", "value"))


def list_files(spark: SparkSession, glob: str) -> DataFrame:
    """``path`` of every file that :func:`read_lines` reads for ``glob``, empty ones included.

    The names come from listings; no file is opened.
    """
    # The listing writes file:///x where a row has file:/x.
    found = [re.sub("^([^:/]+):///", r"\1:/", unquote(path)) for path in spark.read.text(glob).inputFiles()]
    found += _hidden_files(spark, glob)
    return spark.createDataFrame([(path,) for path in found], "path string")


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of landing lines (line_id, path, file_ts, line_no, value)."""
    return spread(spark.read.parquet(path))
