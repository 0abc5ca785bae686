"""Scraped pages as records: one row per page, its keys in a map.

Keys are kept exactly as written (case, spaces and dashes matter and
'Release date' differs from 'Release Date'), which a map does and Spark's
case-insensitive column names would not. Values stay ``VARIANT`` so strings,
lists, numbers and JSON null remain distinguishable.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwright.functions.variants import json_text
from reelwright.session import apply_job_conf, materialize

REC = "rec"


def parse_record(body: Column, ord_col: Column) -> Column:
    """JSON object text to ``MAP<STRING, VARIANT>``; fails naming the record's
    position when the body is not a JSON object. A repeated key keeps its
    last value."""
    v = F.try_parse_json(body)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(v.isNotNull() & is_object, v.cast("map<string,variant>")).otherwise(
        F.raise_error(F.concat(F.lit("wiki record at ord "), ord_col.cast("string"),
                               F.lit(" is not a JSON object"))).cast("map<string,variant>"))


def is_record(body: Column) -> Column:
    """True for text that ``parse_record`` accepts, false for any other and NULL."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT"), F.lit(False))


def scan_records(spark: SparkSession, pages: DataFrame, ord_col: str = "ord",
                 body_col: str = "body", keep_body: bool = False) -> DataFrame:
    """Pages ``(ord, body)`` to records ``(ord, rec)``; ``body`` kept on request."""
    apply_job_conf(spark)
    cols = [F.col(ord_col).alias("ord"), parse_record(F.col(body_col), F.col(ord_col)).alias(REC)]
    if keep_body:
        cols.append(F.col(body_col).alias("body"))
    # The parsed record comes out of a generator: Catalyst pushes filters on
    # a projected column down into the projection by repeating its
    # expression, which would parse each page once per key test; it cannot
    # push them through a generator's output, so each page is parsed once.
    return pages.select(F.inline(F.array(F.struct(*cols))))


def fields_as_text(rec: Column) -> Column:
    """Every value of a record map as compact JSON text."""
    return F.transform_values(rec, lambda k, v: json_text(v))


PLACE = ["file_no", "block"]


def earlier_sum(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with ``value`` replaced by its sum over all earlier rows of the file.

    Each block of a file is summed by itself, and then one row per block.
    """
    within = Window.partitionBy(*PLACE).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("file_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*PLACE).agg(F.sum(value).alias("_n")).select(*PLACE, F.sum("_n").over(before).alias("_before"))
    zero = F.lit(0)
    return rows.join(blocks, PLACE).withColumn(
        value, F.coalesce(F.sum(value).over(within), zero) + F.coalesce("_before", zero)).drop("_before")


def read_json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages from JSON files that each hold one array of objects.

    Returns ``(ord, body)``: ``body`` is each object's JSON text and ``ord``
    its position, file number (files in path order) times 2^32 plus the
    position in its file, so ordering by ``ord`` is file order. A truncated
    file, or one with anything else between its objects, fails the read.

    A large file is read by many tasks. It is cut at every closing brace,
    wherever that stands. Whether a piece begins inside a string follows from
    the quotes in all pieces before it, and then the braces outside strings
    tell which pieces make up an object. What is known of whole files is sent
    to all tasks, since a join on the file would gather its text in one.
    """
    raw = spark.read.text(path, lineSep="}")
    files = sorted({urlparse(p).path for p in raw.inputFiles()})
    index = spark.createDataFrame([(i, p) for i, p in enumerate(files)], "file_no bigint, file_key string")
    pieces = materialize(raw.select(
        F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")).alias("file_key"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
        .join(F.broadcast(index), "file_key").drop("file_key"))
    # Without escapes, quotes and strings are easy to tell.
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    braces = lambda text: F.length(F.regexp_replace(F.regexp_replace(text, '"[^"]*("|$)', ""), "[^{]", ""))
    marks = materialize(pieces.select(
        *PLACE, "row", F.length(F.regexp_replace(plain, '[^"]', "")).alias("quotes"), braces(plain).alias("outside"),
        braces(F.regexp_replace(plain, '^[^"]*("|$)', "")).alias("inside")))
    state = earlier_sum(marks.withColumn("own", F.col("quotes")), "quotes")
    begins_inside, ends_inside = F.col("quotes") % 2 == 1, (F.col("quotes") + F.col("own")) % 2 == 1
    depth = F.when(begins_inside, F.col("inside")).otherwise(F.col("outside")) - F.when(ends_inside, 0).otherwise(1)
    depths = earlier_sum(materialize(state.select(*PLACE, "row", depth.alias("depth"), depth.alias("change"),
                                                  ends_inside.alias("open"))), "depth")
    ended = (~F.col("open") & (F.col("depth") + F.col("change") == 0)).cast("int")
    numbered = earlier_sum(materialize(depths.select(*PLACE, "row", ended.alias("object"))), "object")
    # What follows the last object is an object of its own until here.
    piece = pieces.join(numbered, [*PLACE, "row"]).select("file_no", "object", F.struct("block", "row", "value").alias("piece"))
    # Files without any text get one without pieces, which is wrong too.
    no_piece = index.select("file_no", F.lit(0).cast("long").alias("object"), F.lit(None).cast(piece.schema["piece"].dataType).alias("piece"))
    objects = piece.unionByName(no_piece).groupBy("file_no", "object").agg(
        F.array_join(F.sort_array(F.collect_list("piece"))["value"], "}").alias("text"))
    last = index.join(numbered.groupBy("file_no").agg(F.max("object").alias("last")), "file_no", "left").fillna(0, ["last"])
    first, end = F.col("object") == 0, F.col("object") == F.col("last")
    expected = F.when(end, F.when(first, r"^\s*\[\s*\]\s*$").otherwise(r"^\s*\]\s*$")) \
        .otherwise(F.when(first, r"^\s*\[\s*\{").otherwise(r"^\s*,\s*\{"))
    wrong = F.raise_error(F.concat_ws(" ", F.lit("no whole array of JSON objects:"), "file_key", F.lit("at object"),
                                      F.col("object").cast("string"))).cast("boolean")
    return objects.join(F.broadcast(last), "file_no").where(F.when(F.regexp_like("text", expected), ~end).otherwise(wrong)).select(
        (F.col("file_no") * F.lit(1 << 32) + F.col("object")).alias("ord"),
        F.concat(F.regexp_replace("text", r"^\s*[\[,]\s*", ""), F.lit("}")).alias("body"))


def read_json_lines_records(spark: SparkSession, path: str) -> DataFrame:
    """Scraped pages from JSON Lines files (one object per line), splittable
    so large files are read in parallel.

    Returns ``(ord, body)`` with ``ord`` a DECIMAL(38,0) that orders pages as
    they appear across the files in path order, built without a shuffle:
    file rank x 10^25 + start offset of the split x 10^10 + the row's position
    in its task (a task reads each split's lines in order). Blank lines are
    skipped.
    """
    raw = spark.read.text(path)
    files = sorted({urlparse(p).path for p in raw.inputFiles()})
    index = spark.createDataFrame([(i, p) for i, p in enumerate(files)], "file_no bigint, file_key string")
    rows = raw.select(F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")).alias("file_key"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("body"))
    # The low 33 bits of the generated id count rows within the task.
    position = F.col("row_id").bitwiseAND(F.lit((1 << 33) - 1))
    dec = "decimal(38,0)"
    ord_key = (F.col("file_no").cast(dec) * F.expr("CAST('1e25' AS DECIMAL(38,0))")
               + F.col("block").cast(dec) * F.lit(10 ** 10).cast(dec) + position.cast(dec))
    return (rows.where(F.trim(F.col("body")) != "").join(F.broadcast(index), "file_key")
            .select(ord_key.cast(dec).alias("ord"), "body"))
