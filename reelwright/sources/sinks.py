"""Writing result tables: create once, append with an audit, reload in place,
and a resumable load that survives stops without losing or doubling rows.

A table is a Parquet folder (or a JDBC table when a ``JdbcTarget`` is given).
Each executor writes its own partitions; Spark's commit protocol publishes a
job's files only when the whole job succeeds.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """A table in a SQL database reached through JDBC."""
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int | None = None


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small marker file through the cluster file system.

    It appears under its name only when complete: a stop while writing leaves
    no half file behind.
    """
    folder, name = path.rsplit("/", 1)
    fs, part = _hadoop_fs(spark, f"{folder}/.{name}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, _hadoop_fs(spark, path)[1]):
        raise OSError(f"cannot write {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small marker file through the cluster file system."""
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def _jdbc_writer(df: DataFrame, target: JdbcTarget, mode: str):
    w = df.write.mode(mode).option("batchsize", target.batch_size)
    if target.num_partitions:
        w = w.option("numPartitions", target.num_partitions)
    return w, target.properties


def write_table(df: DataFrame, target, mode: str = "errorifexists") -> int:
    """Write ``df`` and return the rows written, counted while writing.

    ``mode`` is Spark's save mode: ``errorifexists`` creates a new table and
    fails (leaving the old one untouched) when it exists, ``append`` adds rows.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if isinstance(target, JdbcTarget):
        # A JDBC write reports no metrics, so the rows are counted by themselves.
        # That is cheap for a stored table; store the result of a long job first.
        writer, props = _jdbc_writer(df, target, mode)
        writer.jdbc(target.url, target.table, properties=props)
        return df.count()
    observed.write.mode(mode).parquet(target)
    return int(obs.get.get("rows", 0))


def create_table(df: DataFrame, target) -> int:
    """Create a new table from ``df``; fail if it already exists."""
    return write_table(df, target, "errorifexists")


def append_with_audit(df: DataFrame, target) -> dict:
    """Append ``df`` and report ``rows_read``, ``rows_written`` and ``seconds``."""
    start = time.time()
    rows_read = df.count()
    rows_written = write_table(df, target, "append")
    return {"rows_read": rows_read, "rows_written": rows_written, "seconds": time.time() - start}


def audit_frame(spark: SparkSession, audit: dict) -> DataFrame:
    return spark.createDataFrame(
        [(int(audit["rows_read"]), int(audit["rows_written"]), float(audit["seconds"]))],
        "rows_read bigint, rows_written bigint, seconds double")


def reload_table(df: DataFrame, target) -> int:
    """Replace all rows of an existing table, keeping its columns and types.

    The new rows are conformed to the existing definition (same names, order
    and types) and written with an overwrite; a table that does not exist,
    or rows lacking one of its columns or bringing others, is an error.
    """
    spark = df.sparkSession
    if isinstance(target, JdbcTarget):
        writer, props = _jdbc_writer(df, target, "overwrite")
        writer.option("truncate", True).jdbc(target.url, target.table, properties=props)
        return df.count()
    if not path_exists(spark, target):
        raise FileNotFoundError(f"table {target} does not exist")
    schema = spark.read.parquet(target).schema
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError("rows lack table columns: " + ", ".join(missing))
    extra = [c for c in df.columns if c not in schema.names]
    if extra:
        raise ValueError("the table lacks columns of the rows: " + ", ".join(extra))
    conformed = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    # Overwriting a folder that the plan also reads would delete its input
    # first, so the rows must come from elsewhere.
    return write_table(conformed, target, "overwrite")


def resumable_load(spark: SparkSession, source_path: str, target: str,
                   pieces: int = 32, max_pieces: int | None = None) -> dict:
    """Load a file-based source into ``target`` in pieces that survive stops.

    The source's files, in path order, are cut into at most ``pieces``
    contiguous groups; each group is one parallel Spark job writing its own
    folder under the target with an overwrite, after which a marker records
    it as done. A restart skips pieces with a marker and rewrites any piece
    that was cut short, so the finished table holds every source row exactly
    as often as the source does. ``max_pieces`` bounds the work done by one
    run (the rest is left for the next run).
    """
    # Spark lists files as URIs, in which spaces and other characters are encoded.
    files = sorted(unquote(f) for f in spark.read.parquet(source_path).inputFiles())
    per_piece = max(1, -(-len(files) // max(1, pieces)))
    pieces = [files[i:i + per_piece] for i in range(0, len(files), per_piece)]
    plan_path = f"{target}/_pieces.json"
    if path_exists(spark, plan_path):
        planned = json.loads(read_text_file(spark, plan_path))
        if planned != pieces:
            raise ValueError(f"source files changed since the load into {target} began")
    else:
        write_text_file(spark, plan_path, json.dumps(pieces))
    done = set(finished_pieces(spark, target))
    loaded = 0
    for i, piece in enumerate(pieces):
        name = f"piece={i:06d}"
        if name in done:
            continue
        if max_pieces is not None and loaded >= max_pieces:
            break
        spark.read.parquet(*piece).write.mode("overwrite").parquet(f"{target}/data/{name}")
        write_text_file(spark, f"{target}/_done/{name}", "done")
        loaded += 1
    remaining = len(pieces) - len(finished_pieces(spark, target))
    return {"pieces": len(pieces), "loaded_now": loaded, "remaining": remaining}


def finished_pieces(spark: SparkSession, target: str) -> list[str]:
    return [n for n in list_names(spark, f"{target}/_done") if n.startswith("piece=")]


def read_resumable(spark: SparkSession, target: str) -> DataFrame:
    """The finished pieces of a resumable load (pieces without a marker are ignored)."""
    done = finished_pieces(spark, target)
    if not done:
        raise FileNotFoundError(f"no finished pieces under {target}")
    return spark.read.parquet(*[f"{target}/data/{name}" for name in done]).drop("piece")
