"""Readers for the files described by a manifest. Read behaviour never depends on file size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assayline.functions.columns import alias_columns, quote_identifier
from assayline.operators.joins import broadcast_if_small, lookup_join
from assayline.quality.rules import warn
from assayline.sources.files import HadoopFileSystem, list_input_files
from assayline.sources.manifest import Source

LOG = logging.getLogger(__name__)

# RFC 4180 quoting, where a backslash is a literal character. Spark reads a field equal to
# nullValue as null, so a sentinel that no feed contains preserves quoted empty strings. With any
# line separator other than LF, the parser would rewrite line breaks inside fields, and with
# column pruning it could not detect how many fields a record has.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\ufdd0",
    "timeZone": "UTC",
    "lineSep": "\n",
    "columnPruning": False,
}

# Every reader adds this column to flag records with more fields than the source has columns.
EXTRA_FIELDS_COLUMN = "_has_surplus_cells"
NO_EXTRA_FIELDS_RULE = warn("no_surplus_cells", f"NOT {EXTRA_FIELDS_COLUMN}")

# A large upload lands as a directory of part files, named in Spark's partitionBy style.
PARTS_FOLDER_PREFIX = "source_file="

# Matches the URI scheme and authority, which Spark does not format consistently.
URI_PREFIX_PATTERN = r"\A[^/]*(//[^/]*)?"

MAX_NAMES_PER_MESSAGE = 20


class EmptySourceError(Exception):
    """Raised when a source or file has no data rows, which suggests a broken export."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"No data rows in {', '.join(names)}")


def read_typed(spark: SparkSession, source: Source, landing_dir: str) -> DataFrame:
    """Read a source with its explicit schema. Values that do not match their type become null.

    Raises ``EmptySourceError`` if the source has no data rows.
    """
    df = read_typed_or_empty(spark, source, landing_dir)
    if df.isEmpty():
        raise EmptySourceError([source.location(landing_dir)])
    return df


def read_typed_or_empty(
    spark: SparkSession, source: Source, landing_dir: str
) -> DataFrame:
    """Like ``read_typed``, but return an empty DataFrame for a missing or empty source."""
    return _read_records(
        spark, source, landing_dir, StructType.fromDDL(source.schema)
    ).drop("_uri")


def read_as_text(spark: SparkSession, source: Source, landing_dir: str) -> DataFrame:
    """Read a source as string columns named by its header, and add ``source_file``."""
    reader = spark.read.format(source.format).options(**_reader_options(source))
    header = reader.load(source.location(landing_dir), header=True).schema
    fields = [
        StructField(field.name.removesuffix("\r"), field.dataType) for field in header
    ]
    df = _read_records(spark, source, landing_dir, StructType(fields), header=True)
    return df.withColumnRenamed("_uri", "source_file")


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for reading a directory of many small files and a few large ones.

    By default Spark starts one listing task per subdirectory and assumes a 4 MB open cost per
    file, which packs the few large files into the same task. It also creates only one task per
    core, so cores that get the smallest files soon go idle.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.files.minPartitionNum": str(4 * cores),
    }


class RegisteredFiles:
    """Reader for the files of a source that are listed in the registry's ``source_file`` column.

    The directory is listed once, and one scan reads all files as positional string fields. Each
    file's registry row selects the layout that names them; columns not in that layout are null.
    """

    def __init__(
        self, spark: SparkSession, source: Source, landing_dir: str, registry: DataFrame
    ):
        self._source = source
        self._location = source.location(landing_dir)
        self._registry = registry.drop(EXTRA_FIELDS_COLUMN)
        self._width = max(len(layout.cells) for layout in source.layouts)
        schema = StructType(
            [StructField(f"cell_{i}", StringType()) for i in range(self._width)]
        )
        self._scan = _read_records(
            spark, source, landing_dir, schema, recursiveFileLookup=True
        )

    def lines(self) -> DataFrame:
        """Return ``source_file`` and the source's columns for each line of a registered file."""
        columns = StructType.fromDDL(self._source.schema).names
        extra_field_checks = (
            f"({layout.condition}) AND cell_{position} IS NOT NULL"
            for layout in self._source.layouts
            for position in range(len(layout.cells), self._width)
        )
        lines = self._scan.withColumn("source_file", _upload_name("_uri"))
        registry = broadcast_if_small(self._registry)
        return lookup_join(lines, registry, "source_file", how="inner").select(
            "source_file",
            *alias_columns(
                **{name: _field_expr(self._source, name) for name in columns}
            ),
            F.expr(" OR ".join([EXTRA_FIELDS_COLUMN, *extra_field_checks])).alias(
                EXTRA_FIELDS_COLUMN
            ),
        )

    def check(self) -> None:
        """Raise ``EmptySourceError`` if a registered file has landed but has no data rows.

        Registered files that have not landed are logged as a warning.
        """
        path = F.regexp_replace("uri", URI_PREFIX_PATTERN, "").alias("uri")
        non_empty = self._scan.select("_uri").distinct().toDF("uri")
        landed = list_input_files(self._scan).select(
            path, _upload_name("uri").alias("source_file")
        )
        files = landed.join(
            non_empty.select(path, F.lit(True).alias("has_rows")), "uri", "left"
        )
        # Spark skips files whose names start with a dot or an underscore.
        is_hidden = F.col("source_file").rlike("^[._]")
        invalid = (
            self._registry.select("source_file")
            .join(files, "source_file", "left")
            .filter("has_rows IS NULL")
            .select(
                "source_file",
                *alias_columns(listed="uri IS NOT NULL", hidden=is_hidden),
            )
        )
        by_severity = invalid.distinct().orderBy(
            F.desc("listed"), F.desc("hidden"), "source_file"
        )
        examples = by_severity.take(MAX_NAMES_PER_MESSAGE)

        fs = HadoopFileSystem(self._scan.sparkSession, self._location)
        empty_files = [
            name
            for name, listed, hidden in examples
            if listed or (hidden and fs.exists(f"{self._location}/{name}"))
        ]
        if empty_files:
            raise EmptySourceError(empty_files)
        if examples:
            if landed.isEmpty():
                raise EmptySourceError([self._location])
            names = ", ".join(row.source_file for row in examples)
            LOG.warning(
                "%d registered file(s) have not landed, such as %s",
                invalid.count(),
                names,
            )


def _reader_options(source: Source) -> dict[str, str | bool]:
    if source.format != "csv":
        return source.options
    declared = {
        "header": source.header,
        "sep": source.delimiter,
        "multiLine": source.multi_line,
    }
    return CSV_DIALECT | declared | source.options


def _read_records(
    spark: SparkSession,
    source: Source,
    landing_dir: str,
    schema: StructType,
    **overrides: bool,
) -> DataFrame:
    """Read the schema's columns, plus ``EXTRA_FIELDS_COLUMN`` and the file's ``_uri``.

    Returns no rows if nothing has landed. The last CSV field is first read as a string to strip
    the line ending. Raw text is only available for corrupt records, so only those are inspected.
    """
    location = source.location(landing_dir)
    options = _reader_options(source) | overrides
    paths = [location] if HadoopFileSystem(spark, location).matches(location) else []
    reader = spark.read.format(source.format).options(**options)
    uri = F.col("_metadata.file_path").alias("_uri")
    if source.format != "csv":
        return (
            reader.schema(schema)
            .load(paths)
            .select("*", F.lit(False).alias(EXTRA_FIELDS_COLUMN), uri)
        )

    *leading, last = schema.fields
    read_schema = StructType(leading).add("_last", "string").add("_misfit", "string")
    df = reader.schema(read_schema).load(paths, columnNameOfCorruptRecord="_misfit")
    last_col = F.col("_last")
    corrupt = F.col("_misfit")
    if not options["multiLine"]:
        is_truncated = last_col.isNull() & (
            _count_occurrences(corrupt, options["quote"]) % 2 == 1
        )
        message = F.lit(
            f"A cell of {source.name} holds a line break: set multi_line for it."
        )
        df = df.filter(F.when(is_truncated, F.raise_error(message)).otherwise(True))
    if source.carriage_returns:
        is_blank = (
            last_col.isNull() & corrupt.isNotNull() & corrupt.rlike(r"\A[\r\n]*\z")
        )
        df = df.filter(~is_blank)
        stripped = F.when(last_col != "\r", F.left(last_col, F.length(last_col) - 1))
        last_col = F.when(last_col.endswith("\r"), stripped).otherwise(last_col)

    csv_options = {
        name: str(value) for name, value in options.items() if name != "header"
    }
    if last.dataType != StringType():
        last_col = F.from_csv(
            last_col, f"value {last.dataType.simpleString()}", csv_options
        )["value"]
    extended_schema = ", ".join(f"cell_{i} STRING" for i in range(len(schema) + 1))
    extra_field = F.from_csv(corrupt, extended_schema, csv_options)[
        f"cell_{len(schema)}"
    ]
    delimiter_count = _count_occurrences(corrupt, source.delimiter)
    has_extra = (
        corrupt.isNotNull() & (delimiter_count >= len(schema)) & extra_field.isNotNull()
    )
    leading_cols = (F.col(quote_identifier(field.name)) for field in schema.fields[:-1])
    return df.select(
        *leading_cols,
        last_col.alias(last.name),
        has_extra.alias(EXTRA_FIELDS_COLUMN),
        uri,
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _field_expr(source: Source, name: str) -> str:
    when_clauses = " ".join(
        f"WHEN {layout.condition} THEN cell_{layout.cells.index(name)}"
        for layout in source.layouts
        if name in layout.cells
    )
    return f"CASE {when_clauses} END" if when_clauses else "string(NULL)"


def _upload_name(uri_col: str) -> Column:
    """Extract the uploaded file name from a URI, using the parent directory for part files."""
    # This runs per row, where a regex over the full path would cost more than parsing the fields.
    parent = F.substring_index(F.substring_index(uri_col, "/", -2), "/", 1)
    is_part = parent.startswith(PARTS_FOLDER_PREFIX) & (parent != PARTS_FOLDER_PREFIX)
    multipart_name = _percent_decode(
        _percent_decode(F.substr(parent, F.lit(len(PARTS_FOLDER_PREFIX) + 1)))
    )
    return F.when(is_part, multipart_name).otherwise(
        _percent_decode(F.substring_index(uri_col, "/", -1))
    )


def _percent_decode(text: Column) -> Column:
    # Escape plus signs, which url_decode would otherwise convert to spaces.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
