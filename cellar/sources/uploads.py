"""Parsing raw CSV sheets stored as text in a table.

Each upload row carries a whole CSV document: a header record, then data
records.  Fields are comma separated; a field may be double-quoted, and a
quoted field may hold commas, doubled quotes and line breaks.  Records end
with LF or CRLF; the last line end may be missing.

The split into records and fields is done with Java regular expressions
inside Spark (``regexp_extract_all``), so parsing stays in the JVM and runs
in the scan's tasks.  The patterns use possessive quantifiers so long quoted
fields (pasted logs) do not make the matcher recurse per character.

Columns are bound by header name, not position: names are trimmed,
lower-cased and spaces become underscores, so "Fixed Acidity", "fixed
acidity" and "fixed_acidity" all bind to ``fixed_acidity``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.columns import LAB_SHEET_ORDER

# A record: runs of unquoted characters and complete quoted fields, up to a
# line end or the end of the text.
RECORD_PATTERN = r'((?:[^"\r\n]++|"[^"]*+(?:""[^"]*+)*+")*+)(?:\r?\n|$)'

# A field: a quoted field or a run of characters without comma or quote,
# preceded by a comma.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A whole number, for the quality cell.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Optional columns of a sheet, after header normalisation.
OPTIONAL_COLUMNS = ["sample_id", "quality", "sample_date", "note"]

# Required columns: the 11 measurements.
REQUIRED_COLUMNS = list(LAB_SHEET_ORDER)

KNOWN_COLUMNS = [*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS]

SAMPLE_DATE_FORMAT = "M/d/yyyy"


def split_records(text: Column) -> Column:
    """array<string> of the non-empty records of a CSV text."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: F.length(r) > 0)


def split_fields(record: Column) -> Column:
    """array<string> of the raw (still quoted) fields of one record."""
    # With a comma in front, no match is empty, so an empty first field counts.
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and collapse doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def normalise_header(name: Column) -> Column:
    """Trim, lower-case and turn spaces into underscores."""
    return F.regexp_replace(F.lower(F.trim(unquote(name))), " ", "_")


def computed_once(value: Column) -> Column:
    """``value`` as a generated column.  Spark copies the expression of a plain
    column into each later filter and cell that reads it, and would so divide the
    same text many times; a generated column is read as it is."""
    return F.explode(F.array(value))


def _empty_to_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def parse_sheets(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into headers and data records.

    Returns ``(sheets, records)``:

    - sheets: upload_id, winery_id, header (normalised names), records
      (number of data records), missing_columns (required names absent
      from the header, sorted).
    - records: upload_id, winery_id, line_no (1-based), fields, header,
      positions (where the header has each of KNOWN_COLUMNS, from 1; else 0).
    """
    with_records = uploads.select(
        "upload_id", "winery_id", split_records(F.col("body")).alias("_records")
    )
    n = F.size("_records")
    header = F.transform(split_fields(F.col("_records")[0]), normalise_header)
    sheets = with_records.select(
        "upload_id",
        "winery_id",
        F.when(n > 0, header).otherwise(F.array().cast("array<string>")).alias("header"),
        F.greatest(n - 1, F.lit(0)).cast("int").alias("records"),
        F.col("_records"),
    ).withColumn(
        "missing_columns",
        F.filter(
            F.array(*[F.lit(c) for c in sorted(REQUIRED_COLUMNS)]),
            lambda c: ~F.array_contains(F.col("header"), c),
        ),
    )
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    positions = F.transform(known, lambda n: F.array_position("header", n).cast("int"))
    records = sheets.withColumn("positions", positions).select(
        "upload_id",
        "winery_id",
        "header",
        "positions",
        F.posexplode(F.slice("_records", 2, F.greatest(F.col("records"), F.lit(0)))).alias("_pos", "_record"),
    ).select(
        "upload_id",
        "winery_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        computed_once(split_fields(F.col("_record"))).alias("fields"),
        "header",
        "positions",
    )
    return sheets.drop("_records"), records


def validate_records(records: DataFrame) -> DataFrame:
    """Typed values and a rejection reason (null when accepted) per record.

    A record is rejected when a required column is missing from the header
    (missing_columns), when its field count differs from the header's
    (field_count), when a feature cell is not a finite decimal number
    (bad_feature), or when a quality cell is neither empty nor a whole
    number (bad_quality).

    Cells are bound by header position, unquoted and trimmed before the
    checks.
    """
    fields, header = F.col("fields"), F.col("header")

    # The unquoted cells of all known columns in one array, null without such a
    # column: compact code whichever of the outputs a consumer keeps.
    raw = F.transform("positions", lambda p: F.when(p > 0, F.try_element_at(fields, p)))
    step = records.withColumn("__cells", computed_once(F.transform(raw, unquote)))

    def cell(n: str) -> Column:
        return F.col("__cells")[KNOWN_COLUMNS.index(n)]

    missing = F.exists(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda n: ~F.array_contains(header, n))
    features = F.slice("__cells", 1, len(REQUIRED_COLUMNS))
    feature_ok = F.forall(features, lambda c: F.coalesce(F.trim(c).rlike(DECIMAL_PATTERN), F.lit(False)))
    quality_cell = F.trim(cell("quality"))
    quality_ok = quality_cell.isNull() | (F.length(quality_cell) == 0) | quality_cell.rlike(INTEGER_PATTERN)
    reason = (
        F.when(missing, F.lit("missing_columns"))
        .when(F.size(fields) != F.size(header), F.lit("field_count"))
        .when(~feature_ok, F.lit("bad_feature"))
        .when(~quality_ok, F.lit("bad_quality"))
    )
    return step.select(
        "upload_id",
        "line_no",
        "winery_id",
        _empty_to_null(cell("sample_id")).alias("sample_ref"),
        *[F.trim(cell(c)).try_cast("double").alias(c) for c in REQUIRED_COLUMNS],
        _empty_to_null(quality_cell).try_cast("int").alias("quality"),
        F.try_to_date(_empty_to_null(F.trim(cell("sample_date"))), SAMPLE_DATE_FORMAT).alias("sample_date"),
        _empty_to_null(cell("note")).alias("note"),
        reason.alias("reason"),
    )


def content_key(uploads: DataFrame) -> DataFrame:
    """Add ``content_key``: winery, file name and a SHA-256 digest of the body.

    Re-sent sheets are byte-identical, so equal keys mark copies; grouping on
    the digest avoids shuffling whole bodies.
    """
    return uploads.withColumn(
        "content_key",
        F.struct(F.col("winery_id"), F.col("file_name"), F.sha2(F.col("body"), 256).alias("digest")),
    )
