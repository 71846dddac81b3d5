"""CSV export of finished reports.

A report is delivered as CSV text with a header row and no index column, at
``<root>/reports/<output key>``, replacing any earlier file at that key.
Values are rendered with Spark expressions so the bytes are fixed by this
module rather than by a writer's defaults: booleans as ``True``/``False``,
nulls as empty fields, integers without a decimal point, days as
``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd HH:mm:ss``, and a field quoted
(with inner quotes doubled) only when it holds a comma, a quote or a line
break. Outer spaces are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEEDS_QUOTES = r'[",\r\n]'
# What a store says it can do if it joins files itself.
CONCATENATES = "fs.capability.paths.concat"
JOINED_AT_ONCE = 1000


def quote_field(text: Column) -> Column:
    """Quote a text field when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def render_value(col: Column, dtype: T.DataType) -> Column:
    """One typed value as CSV field text (never null)."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.StringType):
        text = quote_field(col)
    else:
        text = quote_field(col.cast("string"))
    return F.coalesce(text, F.lit(""))


def render_line(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The CSV line of each row."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns or df.columns)
    return F.concat_ws(",", *[render_value(F.col(f"`{c}`"), fields[c]) for c in names])


def header_line(columns: Sequence[str]) -> str:
    """The CSV header line for ``columns``."""
    out = []
    for name in columns:
        if any(ch in name for ch in ',"\r\n'):
            name = '"' + name.replace('"', '""') + '"'
        out.append(name)
    return ",".join(out)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration()


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file to ``dst``, replacing a file already there, in one rename."""
    jvm, conf = _hadoop(spark)
    fs_pkg = jvm.org.apache.hadoop.fs
    dst_path = fs_pkg.Path(dst)
    fc = fs_pkg.FileContext.getFileContext(dst_path.toUri(), conf)
    fc.mkdir(dst_path.getParent(), fs_pkg.permission.FsPermission.getDirDefault(), True)
    rename_enum = getattr(fs_pkg, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_enum, 1)
    opts[0] = rename_enum.OVERWRITE
    fc.rename(fs_pkg.Path(src), dst_path, opts)


def join_files(spark: SparkSession, first: str, parts: Sequence[str], dst: str) -> bool:
    """Write the text ``first`` and then the bytes of ``parts``, in order, to the
    new file ``dst``, and return whether the store joined them itself.

    Stores that can concatenate files (HDFS and others) append the parts to the
    first, in place, so no byte is read or sent. Elsewhere the bytes go from stream
    to stream and are never held. The parts, which are staged for this, are gone
    after that: each as soon as it is copied, so the text isn't stored twice."""
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(dst)
    fs = path.getFileSystem(conf)
    parts = [p for p in parts if fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(p)).getLen()]
    joins = bool(parts) and fs.hasPathCapability(path, CONCATENATES)
    out = fs.create(path, False)
    try:
        out.write(bytearray(first.encode()))
        for part in () if joins else parts:
            with_bytes = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(with_bytes, out, 1 << 20, False)
            finally:
                with_bytes.close()
            fs.delete(jvm.org.apache.hadoop.fs.Path(part), False)
    finally:
        out.close()
    if joins:
        concatenate(spark, fs, path, parts)
    return joins


def concatenate(spark: SparkSession, fs, path, parts: Sequence[str]) -> None:
    """Let the store append ``parts`` to the file at ``path``, some thousand at a
    time, which all stores take."""
    jvm, _ = _hadoop(spark)
    for start in range(0, len(parts), JOINED_AT_ONCE):
        some = parts[start:start + JOINED_AT_ONCE]
        array = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(some))
        for i, part in enumerate(some):
            array[i] = jvm.org.apache.hadoop.fs.Path(part)
        fs.concat(path, array)


def as_one_file(spark: SparkSession, parts: Sequence[str]) -> str:
    """The path of a file with the bytes of ``parts``, in order: the first of them,
    to which the store appends the others, or else a new file beside them."""
    if len(parts) > 1:
        jvm, conf = _hadoop(spark)
        first = jvm.org.apache.hadoop.fs.Path(parts[0])
        fs = first.getFileSystem(conf)
        if not fs.hasPathCapability(first, CONCATENATES):
            join_files(spark, "", parts, f"{parts[0]}-whole")
            return f"{parts[0]}-whole"
        concatenate(spark, fs, first, parts[1:])
    return parts[0]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def part_files(spark: SparkSession, folder: str) -> list[str]:
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.getPath().getName().startswith("part-"))


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report files under ``<root>/reports``: ``s3_output_key`` and ``bytes``.
    Spark lists large stores in tasks, and reads no file."""
    folder = f"{root.rstrip('/')}/reports"
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(conf).exists(path):
        return spark.createDataFrame([], "s3_output_key string, bytes bigint")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    within = f"/{'/'.join(folder.split('/')[-2:])}/"
    key = F.substring("path", F.instr("path", within) + len(within), F.length("path"))
    return files.select(key.alias("s3_output_key"), F.col("length").alias("bytes"))


def valid_output_key(key: str | None) -> bool:
    """An output key must be relative and must not climb out of the reports folder."""
    return bool(key) and not key.startswith("/") and ".." not in key


def write_report_csv(df: DataFrame, root: str, key: str, *, order_by: Sequence[str] = (),
                     single_file: bool = True, line: Column | None = None,
                     header: str | None = None) -> str:
    """Write a report as CSV text at ``<root>/reports/<key>`` and return that path.

    ``order_by`` fixes the row order in the file. Lines are rendered, sorted and
    written in parallel, as parts that follow each other; a single file is then
    joined from their bytes. ``single_file=False`` leaves the parts in a folder
    at that path, the header in the first. ``line``/``header`` give a
    pre-rendered row and header (used for day grids, whose columns are the
    calendar's days).
    """
    if not valid_output_key(key):
        raise ValueError(f"invalid output key {key!r}")
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/reports/{key}"
    first = (header_line(df.columns) if header is None else header) + "\n"
    value = (render_line(df) if line is None else line).alias("value")
    lines = df.select(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(order_by)], value)
    if order_by:
        lines = lines.orderBy(*[f"_o{i}" for i in range(len(order_by))])
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    lines.select("value").write.text(f"{staging}/parts" if single_file else target)
    if single_file:
        # beside the parts, where stores that join files want it
        join_files(spark, first, part_files(spark, f"{staging}/parts"), f"{staging}/parts/whole")
        replace_file(spark, f"{staging}/parts/whole", target)
    else:
        join_files(spark, first, [], f"{target}/part-00000")
    remove_own_folder(spark, staging)
    return target


def grid_lines(grid, headers: Sequence[tuple[str, str]] = ()) -> tuple[DataFrame, Column, str]:
    """A ``DayGrid``'s rows, their CSV line with one field per calendar day, and
    the header line, in which days are named yyyy-MM-dd.

    Each row is rendered from its day -> cell map in one expression, so a
    calendar of hundreds of days does not become hundreds of columns.
    """
    rename, rows = dict(headers), grid.rows_with_bounds()
    fixed = [render_value(F.col(c), rows.schema[c].dataType) for c in grid.columns]
    line = F.concat_ws(",", *fixed, F.array_join(grid.cells_in_order(quote_field), ","))
    days = [d.isoformat() for d in grid.days()]
    return rows, line, header_line([rename.get(c, c) for c in grid.columns] + days)


def write_grid_csv(grid, root: str, key: str, *, headers: Sequence[tuple[str, str]] = (),
                   single_file: bool = True) -> str:
    """Write a ``DayGrid`` widened to one column per calendar day, ascending,
    rows in the grid's order."""
    rows, line, header = grid_lines(grid, headers)
    return write_report_csv(rows, root, key, order_by=grid.order, single_file=single_file,
                            line=line, header=header)


def grid_records(grid, folder: str, headers: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """The records of the file that ``write_grid_csv`` writes: ``record`` (0 for
    the header, then 1, 2, ... in file order) and ``text``. Without rows there
    are none. Sorted lines are kept in ``folder``, which is new: their number
    within a part, and the rows of all parts before it, give the record."""
    rows, line, header = grid_lines(grid, headers)
    spark = rows.sparkSession
    (rows.select(*[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(grid.order)], line.alias("text"))
         .orderBy(*[f"_o{i}" for i in range(len(grid.order))])
         .select(F.monotonically_increasing_id().alias("place"), "text").write.parquet(folder))
    part = F.shiftright("place", 33).alias("part")
    lines, before, offsets = spark.read.parquet(folder), 1, []
    for row in lines.groupBy(part).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["n"]
    starts = spark.createDataFrame([*offsets, *([(-1, 0)] if offsets else [])], "part bigint, start bigint")
    first = starts.where("part = -1").select(F.col("start").alias("record"), F.lit(header).alias("text"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return first.unionByName(lines.withColumn("part", part).join(starts, "part")
                                  .select((F.col("start") + within).alias("record"), "text"))
