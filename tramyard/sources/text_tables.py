"""Read CSV files with a header row losslessly as string columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from tramyard.locations import Location

# RFC 4180: quotes inside a quoted value are escaped by doubling, and whitespace is significant.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A byte order mark prevents the parser from recognizing the quotes around the first column name.
_HEADER_STRIP_CHARS = '\N{ZERO WIDTH NO-BREAK SPACE}" '


class UnusableFileError(ValueError):
    """Raised when a file is missing or lacks a required column."""


def read_text_table(
    file: Location, columns: Sequence[str], required: Collection[str]
) -> DataFrame:
    """Read `columns` from a UTF-8 CSV `file`, or a directory of such files with the same header.

    Columns are matched by name, in any order. Extra columns are ignored, and missing ones are null
    unless they are `required`. Empty values become null. `unreadable` holds the raw text of records
    whose field count does not match the header, and is null otherwise.

    Files are normally split across tasks by line. Multiline mode, which makes them unsplittable, is
    only used if a quoted value spans lines, as detected by a line with an odd number of quotes.
    """
    if not file.exists():
        raise UnusableFileError(f"{file} is missing")
    spark, path = file.spark, str(file)
    is_multiline = (
        not spark.read.text(path)
        .filter("""regexp_count(value, '"') % 2 = 1""")
        .isEmpty()
    )
    # Disable column pruning: Spark only checks a record's field count if it parses every field.
    options = CSV_OPTIONS | {"multiLine": is_multiline, "columnPruning": False}
    header = [
        name.strip(_HEADER_STRIP_CHARS)
        for name in spark.read.options(**options).csv(path).columns
    ]
    if missing_columns := [name for name in required if name not in header]:
        raise UnusableFileError(
            f"{file} lacks the columns {', '.join(missing_columns)}"
        )

    fields = [f"field{index}" for index in range(len(header))]
    schema = ", ".join(f"{name} string" for name in [*fields, "unreadable"])
    reader = spark.read.options(columnNameOfCorruptRecord="unreadable", **options)
    columns_by_name = {
        name: nullif(field, lit("")) for name, field in zip(header, fields)
    }
    projection = (
        columns_by_name.get(name, lit(None)).cast("string").alias(name)
        for name in columns
    )
    return reader.csv(path, schema).select(*projection, "unreadable")
