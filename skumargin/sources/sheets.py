"""Readers for spreadsheet exports.

Every tab of the workbook is exported as one table whose cells are all text,
plus ``row_no``: the position of the line in its export (a larger number was
entered later). The readers keep cells as text; cleaning happens in
``skumargin.functions.cells`` so bad cells never fail a read.

Exports may be Parquet (the default) or CSV.
Headers may be bilingual, ``English/中文``: only the text before the slash is used.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skumargin.session import checkpoint_root

ROW_NO = "row_no"

# The nine sheet exports the workbook provides.
SHEETS = (
    "platform_sales",
    "sku_sheet",
    "inventory_report",
    "freight_sheet",
    "container_report",
    "arrival_sheet",
    "price_change_head",
    "price_change",
    "image_sheet",
)


class MissingColumnsError(ValueError):
    """A sheet export lacks columns a table build needs."""


def simplify_header(name: str) -> str:
    """``'COGS/成本'`` -> ``'COGS'``: the text before the first slash, trimmed."""
    return str(name).split("/")[0].strip()


def simplify_headers(df: DataFrame) -> DataFrame:
    """Rename bilingual headers to their part before the slash.

    When two headers simplify to the same name the later column wins, as a
    later key replaces an earlier one in a lookup by header.
    """
    simplified = [simplify_header(c) for c in df.columns]
    if simplified == df.columns:
        return df
    if len(set(simplified)) == len(simplified):
        return df.toDF(*simplified)
    last_position = {name: i for i, name in enumerate(simplified)}
    keep = [
        "{} AS {}".format(_quote(original), _quote(name))
        for i, (original, name) in enumerate(zip(df.columns, simplified))
        if last_position[name] == i
    ]
    return df.selectExpr(*keep)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def as_text(df: DataFrame, keep: Iterable[str] = (ROW_NO,)) -> DataFrame:
    """Cast every column but ``keep`` to string, so all cells are read as text."""
    keep = set(keep)
    types = dict(df.dtypes)
    if all(c in keep or types[c] == "string" for c in df.columns):
        return df
    return df.selectExpr(
        *[_quote(c) if c in keep or types[c] == "string" else "CAST({0} AS STRING) AS {0}".format(_quote(c)) for c in df.columns]
    )


def fill_missing(df: DataFrame, columns: Iterable[str], value: str | None = "0") -> DataFrame:
    """Add each absent column as a constant text cell (older exports lack newer columns)."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            df = df.withColumn(c, F.lit(value).cast("string"))
    return df


def has_columns(df: DataFrame, columns: Iterable[str]) -> bool:
    return set(columns) <= set(df.columns)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` naming the columns ``table`` needs but lacks."""
    missing = [c for c in columns if c not in set(df.columns)]
    if missing:
        raise MissingColumnsError("{} lacks column(s): {}".format(table, ", ".join(missing)))


def sheet_path(root: str, name: str, fmt: str = "parquet") -> str:
    return "{}/{}.{}".format(root.rstrip("/"), name, fmt)


def read_sheet(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One sheet export as text cells with simplified headers."""
    if fmt not in ("parquet", "csv"):
        raise ValueError("unsupported sheet format: {}".format(fmt))
    path = sheet_path(root, name, fmt)
    df = simplify_headers(spark.read.parquet(path)) if fmt == "parquet" else read_csv_sheet(spark, path)
    if dict(df.dtypes).get(ROW_NO) != "bigint":
        df = df.withColumn(ROW_NO, F.col(ROW_NO).cast("bigint"))
    return as_text(df)


# CSV exports: one or several files a sheet, with every line numbered in order.
# Cells may hold commas, quotes and line breaks, so a file is read by one task.
# Each file is parsed once, into Parquet under the shared checkpoint folder, and
# everything after that reads in parallel from there.

_FOLDER, _FILE, _LINE = "_folder", "_file", "_line"


def _reader(spark: SparkSession, header: bool):
    return (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _layouts(spark: SparkSession, path: str, header: bool) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their columns, read from the first record of each file."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = [r.path for r in listing.where("length > 0").select("path").collect()]
    layouts = defaultdict(list)
    for file in files:
        layouts[tuple(_reader(spark, header).csv(file).columns)].append(file)
    if not header and layouts:  # a grid has no names to tell its columns by: all files take the widest form
        return {max(layouts, key=len): files}
    return layouts


def numbered_lines(parsed: DataFrame) -> DataFrame:
    """Adds ``row_no``: 0, 1, ... over all files in the order of their names.

    Only the lines of each file are counted; no line is sorted or shuffled.
    """
    files = parsed.groupBy(_FOLDER, _FILE).agg(F.min(_LINE).alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy(_FOLDER, _FILE)) - F.col("lines")  # one row per file
    starts = files.select(_FOLDER, _FILE, (before - F.col("first")).alias("shift"))
    cells = [c for c in parsed.columns if c not in (_FOLDER, _FILE, _LINE, ROW_NO)]
    return parsed.join(F.broadcast(starts), [_FOLDER, _FILE]).select((F.col(_LINE) + F.col("shift")).alias(ROW_NO), *cells)


def _parse(spark: SparkSession, path: str, header: bool) -> DataFrame:
    parts = []
    for columns, files in _layouts(spark, path, header).items():
        schema = StructType([StructField(c, StringType()) for c in columns])
        lines = _reader(spark, header).schema(schema).csv(files)
        # Lines of a file keep their order in the task that reads it.
        place = lines.select(
            "*",
            F.regexp_replace("_metadata.file_path", "[^/]*$", "").alias(_FOLDER),
            F.col("_metadata.file_name").alias(_FILE),
            F.monotonically_increasing_id().alias(_LINE),
        )
        parts.append(simplify_headers(place))
    if not parts:
        raise FileNotFoundError("no CSV lines at {}".format(path))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    staged = "{}/csv-{}".format(checkpoint_root(spark), uuid.uuid4().hex)
    whole.write.parquet(staged)
    return spark.read.schema(whole.schema).parquet(staged)


def read_csv_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A sheet from its CSV file or folder of files, all cells as text.

    Every file starts with a header; the order of its columns may differ from
    file to file, and a column that a file lacks is null there. A line is later
    when its file name is greater or it stands further down. An export with its
    own ``row_no`` keeps it.
    """
    parsed = _parse(spark, path, header=True)
    if ROW_NO in parsed.columns:
        return parsed.drop(_FOLDER, _FILE, _LINE)
    return numbered_lines(parsed)


def read_grid_csv(spark: SparkSession, path: str, header_rows: int = 2) -> tuple[DataFrame, DataFrame]:
    """A sheet without column names (such as the weekly price sheet) as its header rows and its data rows.

    The first file by name opens with the header rows. Columns are named by
    position (``c000``, ``c001``, ...).
    """
    parsed = _parse(spark, path, header=False)
    names = ["c{:03d}".format(i) for i in range(len(parsed.columns) - 3)]
    grid = numbered_lines(parsed.toDF(*names, _FOLDER, _FILE, _LINE))
    return grid.where(F.col(ROW_NO) < header_rows), grid.where(F.col(ROW_NO) >= header_rows)
