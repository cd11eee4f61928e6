"""Read GPS history exports: CSV files whose columns and column order vary from file to file.

Spark binds CSV columns by position, so records are parsed positionally and their fields are then
mapped using each file's header. Files are read line by line so that large files are splittable.
Only *irregular* files, where lines do not map one-to-one to records, are read in multiline mode.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbeat.plans.reuse import broadcast_if_small
from fleetbeat.schemas import ARCHIVE_COLUMNS
from fleetbeat.sources.filesystem import AtomicFolder, literal

log = logging.getLogger(__name__)

ENCODING = "GB18030"
PATH_BUCKETS = 1 << 16

_HEADER_NAMES = [column.upper() for column in ARCHIVE_COLUMNS]
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_QUOTE_ESCAPE_OPTIONS = {"escape": '"'}


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List each readable file's `file_path`, `file_size` and `modified_at` without opening it."""
    files = spark.read.load(literal(folder), "binaryFile").filter(_is_readable())
    return files.selectExpr(
        "_metadata.file_path", "length AS file_size", "modificationTime AS modified_at"
    )


def find_unreadable_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the files that Spark can't read until they are renamed, and warn if there are any.

    Spark treats a leading `_` or `.` as marking an incomplete file, and a colon as a URI scheme
    separator.
    """
    names = AtomicFolder(spark, folder).children("{_*,.*,*:*,*._COPYING_}")
    unreadable = sorted(
        name for name in names if name != "_SUCCESS" and not name.endswith(".crc")
    )
    if unreadable:
        log.warning(
            "%d files in %s must be renamed to be read: %s",
            len(unreadable),
            folder,
            unreadable,
        )
    return unreadable


def read_exports(
    spark: SparkSession,
    folder: str,
    encoding: str = ENCODING,
    only: DataFrame | None = None,
    encoded_names: bool = False,
) -> DataFrame:
    """Return one row per CSV record, with `file_path`, `file_name` and the fields as raw strings.

    Missing columns and empty fields are null. `only` selects files by `file_path`; if it is
    omitted, `find_unreadable_file_names` logs any unreadable files. `encoded_names` decodes the
    file names encoded by `unpack_exports`. As a side effect, this enables
    `spark.sql.legacy.javaCharsets` to allow encodings that Spark does not support by default.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    scan = spark.read.text(literal(folder)).filter(_is_readable())
    if only is None:
        find_unreadable_file_names(spark, folder)
    else:
        scan = scan.filter(_file_bucket_filter(only))
    lines = scan.select("_metadata.file_path", "_metadata.file_block_start", "value")
    layouts = _detect_file_layouts(lines, encoding)
    if only is not None:
        layouts = layouts.join(only, "file_path", "semi")
    if encoded_names:
        layouts = layouts.withColumn("file_name", _percent_decode(F.col("file_name")))
    layouts = broadcast_if_small(layouts)
    num_columns, any_irregular = layouts.agg(
        F.max(F.array_max("positions")), F.max("irregular")
    ).first()
    schema = ", ".join(f"cell_{index} string" for index in range(num_columns or 1))

    records = _parse_records_by_line(lines.join(layouts, "file_path"), schema, encoding)
    if any_irregular:
        irregular = layouts.filter("irregular")
        irregular_records = _parse_records_by_file(
            spark, folder, _file_bucket_filter(irregular), schema, encoding
        )
        records = records.unionByName(
            irregular_records.join(irregular, "file_path").select(records.columns)
        )
    column_exprs = [
        f"nullif(get(cells, positions[{index}] - 1), '') AS {column}"
        for index, column in enumerate(ARCHIVE_COLUMNS)
    ]
    return records.selectExpr("file_path", "file_name", *column_exprs)


def _is_readable() -> Column:
    return ~F.col("_metadata.file_name").contains(":")


def _file_bucket_filter(files: DataFrame) -> Column:
    """Build a scan predicate that prunes most files not listed in `files`.

    It matches hash buckets rather than paths, so its size is bounded for any number of files.
    """
    buckets = files.selectExpr(
        f"collect_set(pmod(hash(file_path), {PATH_BUCKETS}))"
    ).first()[0]
    bucket_list = ", ".join(map(str, [-1, *buckets]))
    return F.expr(f"pmod(hash(_metadata.file_path), {PATH_BUCKETS}) IN ({bucket_list})")


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _detect_file_layouts(lines: DataFrame, encoding: str) -> DataFrame:
    """Return each file's `header`, known column `positions` (0 if missing) and `irregular` flag.

    A file is regular if no line ends inside quotes and exactly one line contains known column
    names. Lines are searched without decoding, as quotes and column names match their ASCII bytes.
    """
    line = F.col("value")
    is_header = reduce(or_, map(line.contains, _HEADER_NAMES))
    header = F.when(is_header, line.cast("binary")).alias("header")
    has_unclosed_quote = line.contains('"') & (
        F.regexp_count(line, F.lit('"')) % 2 == 1
    )
    files = (
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_path", header)
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(has_unclosed_quote).alias("open_quote"),
            F.expr("min(IF(file_block_start = 0, line_no, NULL))").alias("line_no"),
        )
        .groupBy("file_path")
        .agg(
            F.expr("min_by(header, line_no) FILTER (WHERE header IS NOT NULL)").alias(
                "header"
            ),
            F.expr("sum(IF(header IS NULL, 0, copies)) != 1 OR any(open_quote)").alias(
                "irregular"
            ),
        )
    )
    names = F.split(F.decode("header", encoding), _COMMA_OUTSIDE_QUOTES)
    names = F.transform(
        names, lambda name: F.btrim(name, F.lit('"\N{BYTE ORDER MARK}'))
    )
    positions = F.array(
        [F.array_position(names, name).cast("int") for name in _HEADER_NAMES]
    )
    file_name = _percent_decode(F.substring_index("file_path", "/", -1))
    return files.withColumns({"positions": positions, "file_name": file_name})


def _parse_records_by_line(lines: DataFrame, schema: str, encoding: str) -> DataFrame:
    line = F.col("value").cast("binary")
    record = F.from_csv(F.decode(line, encoding), schema, _QUOTE_ESCAPE_OPTIONS)
    return (
        lines.filter("NOT irregular AND value != '' AND binary(value) != header")
        .withColumn("record", record)
        .selectExpr("file_path", "file_name", "positions", "array(record.*) AS cells")
    )


def _parse_records_by_file(
    spark: SparkSession, folder: str, file_filter: Column, schema: str, encoding: str
) -> DataFrame:
    """Parse the files matching `file_filter` as multiline CSV.

    The CR of a CRLF line ending is stripped manually, because the parser would also normalize
    line endings inside fields.
    """
    records = spark.read.options(**_QUOTE_ESCAPE_OPTIONS).csv(
        literal(folder),
        schema=schema,
        header=True,
        encoding=encoding,
        multiLine=True,
        lineSep="\n",
    )
    is_blank = F.col("cells")[0].isNotNull() & (
        F.array_compact("cells") == F.array(F.lit("\r"))
    )
    return (
        records.filter(_is_readable() & file_filter)
        .select("_metadata.file_path", F.array(records.columns).alias("cells"))
        .hint("rebalance")
        .filter(~is_blank)
        .withColumn(
            "cells",
            F.transform("cells", lambda cell: F.regexp_replace(cell, r"\r\z", "")),
        )
    )
