"""CSV files with a header: tolerant parsing of external files, and lossless exports."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from shiplag.functions.columns import constant_array, named, nan_to_null, text_columns
from shiplag.functions.temporal import EXACT_TIME_FORMAT, parse_timestamp
from shiplag.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME
from shiplag.sources import files

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Without an explicit lineSep, the parser detects one per file and also normalises it inside quoted fields.
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
_CORRUPT_RECORD_COLUMN = "_uneven_line"
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": EXACT_TIME_FORMAT,
}
# Gzip files are not splittable, so limit the number of records per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 200_000,
}
_DECIMAL_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    time_columns: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into typed columns.

    The header determines the columns and their order. `schema` and `time_columns` only supply types
    by name, and may include columns absent from the file. Other columns remain strings, or get an
    inferred type if there is no `schema`. Empty fields, `MISSING_MARKERS` and invalid timestamps become
    null. LF and CRLF line endings may be mixed, and blank lines are skipped. Malformed numbers,
    records with the wrong number of fields and mismatched headers raise an error.

    `multiline` declares whether fields may contain line breaks. If false, files of any size can be split
    across tasks. If true, each file is read by one task and quoted content is preserved byte for byte,
    except that a lone CR at the very end of a record is always treated as part of the line ending.
    """
    files.require_path(spark, path, "CSV input")
    raw_df = _read_raw_fields(spark, path, multiline)
    markers = _missing_markers_array()
    if schema is None:
        types = _infer_types(
            raw_df,
            [name for name in raw_df.columns if name not in time_columns],
            markers,
        )
    else:
        types = {field.name: field.dataType for field in schema}
    types |= dict.fromkeys(time_columns, TIME)
    cast_exprs = {
        name: _cast_column(name, types.get(name, TEXT), markers)
        for name in raw_df.columns
    }
    return nan_to_null(raw_df.withColumns(cast_exprs))


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Export to a directory of CSV files, optionally gzipped. Null, NaN and empty strings become empty fields.

    Overwrites a previous export. If `path` contains anything else, raises FileExistsError without modifying it.
    """
    if not files.contains_only_spark_output(df.sparkSession, path):
        raise FileExistsError(
            f"{path} is not an earlier export, so it is not replaced."
        )
    writer = nan_to_null(df).write.options(
        **_EXPORT_OPTIONS, **(_COMPRESSION_OPTIONS if compress else {})
    )
    writer.csv(
        path,
        "overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read an export written by `write_csv`. Only empty fields become null; strings such as 'NA' are preserved."""
    reader = spark.read.options(**_EXPORT_OPTIONS)
    return reader.csv(
        path, schema, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers with null, so that other sources match `read_csv`."""
    markers = _missing_markers_array()
    return df.withColumns(
        {name: _null_if_missing(name, markers) for name in text_columns(df)}
    )


def _read_raw_fields(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read all fields as strings. Parser column pruning is disabled because it would hide wrong field counts."""
    line_options = _MULTILINE_OPTIONS if multiline else {}
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        columnPruning=False,
        **line_options,
    )
    header = reader.csv(path).schema
    read_schema = StructType([*header, StructField(_CORRUPT_RECORD_COLUMN, TEXT)])
    raw_df = reader.csv(
        path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

    first, *others = map(named, header.names)
    is_blank = F.coalesce(*others, F.lit(None)).isNull() & F.coalesce(
        first, F.lit("")
    ).rlike(r"\A[\x00-\x20]*\z")
    hint = "" if multiline else " (if fields hold line breaks, declare it as multiline)"
    error_msg = F.concat(
        F.lit(f"{path} has a record with the wrong number of fields{hint}: "),
        _CORRUPT_RECORD_COLUMN,
    )
    is_valid = (
        F.when(F.isnull(_CORRUPT_RECORD_COLUMN), True)
        .when(is_blank, False)
        .otherwise(F.raise_error(error_msg))
    )
    valid_df = raw_df.filter(is_valid).drop(_CORRUPT_RECORD_COLUMN)
    return _strip_carriage_returns(valid_df) if multiline else valid_df


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR that CRLF leaves on an unquoted last field. A comma or another line break implies quoting."""
    name = df.columns[-1]
    last_col = named(name)
    has_trailing_cr = last_col.endswith("\r") & last_col.rlike(r'\A(?!")[^,\r\n]*\r\z')
    trimmed = F.when(
        has_trailing_cr, F.left(last_col, F.length(last_col) - 1)
    ).otherwise(last_col)
    return df.withColumn(name, trimmed).withColumnRenamed(name, name.removesuffix("\r"))


def _missing_markers_array() -> Column:
    return constant_array(["", *MISSING_MARKERS], "string")


def _null_if_missing(name: str, markers: Column) -> Column:
    text = named(name)
    return F.when(~F.array_contains(markers, text), text)


def _cast_column(name: str, data_type: DataType, markers: Column) -> Column:
    if data_type == TEXT:
        return _null_if_missing(name, markers)
    text = named(name)
    if data_type == TIME:
        return parse_timestamp(text)
    casts = [text.try_cast(data_type)]
    if isinstance(data_type, IntegralType):
        # Tools without nullable integers write a count as "3.0".
        casts.append(F.regexp_replace(text, r"(?<=\d)\.0*\s*$", "").try_cast(data_type))
    # Only evaluated for values that fail every cast. The lambda makes Spark split the generated code for a wide
    # file into many small methods; a single method would be too large for the JVM to optimise.
    is_malformed = F.forall(markers, lambda marker: text != marker)
    error_msg = F.concat(
        F.lit(f"Column {name} must be {data_type.simpleString()}, but holds: "), text
    )
    return F.coalesce(*casts, F.when(is_malformed, F.raise_error(error_msg)))


def _infer_types(
    df: DataFrame, columns: Sequence[str], markers: Column
) -> dict[str, DataType]:
    """Infer the first type matching all values of each column. Spark's inference supports only one null marker."""
    candidate_types = [BOOLEAN, LONG, DOUBLE, TEXT]

    def build_type_checks(name: str) -> Column:
        text = _null_if_missing(name, markers)
        checks = [
            F.lower(text).isin("true", "false"),
            text.try_cast(LONG).isNotNull(),
            text.rlike(_DECIMAL_PATTERN),
        ]
        return F.array(
            *[F.bool_and(F.when(text.isNotNull(), check)) for check in checks],
            F.lit(True),
        )

    (type_matches,) = (
        df.groupBy().agg(F.array(*map(build_type_checks, columns))).first()
    )
    return {
        name: candidate_types[matches.index(True)]
        for name, matches in zip(columns, type_matches)
    }
