"""Daily CSV extracts, delivered as text lines, parsed and validated in Spark.

The extracts are one row per text line (file name, line number, text), from a
table or, with :func:`read_extract_files`, from the CSV files themselves.
Line 1 of each file is its header; columns bind by header name, so reordered
columns, extra columns and per-file NULL spellings are all handled per file.
Parsing is column expressions only: a quote-aware split, one join of each data
line to its file's header (one small row per file), and positional lookups, so
files of any number and size parse in parallel without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.schema import MEASURES, NULL_TOKENS, RAW_COLUMNS, TEXT_COLUMNS
from aeris.session import stored
from aeris.sources.storage import publish

# Split on commas that are outside double quotes.
_QUOTE_AWARE_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A decimal number such as 12, -3.5, .5 or 1e-05.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Exact date-time text YYYY-MM-DD HH:MM:SS.
_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_FILE_DATE = r"(\d{4}-\d{2}-\d{2})"

REASONS = ["missing_column", "field_count", "bad_timestamp", "bad_number"]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; surrounding double quotes removed, doubled quotes undone."""
    parts = F.when(
        F.instr(line, '"') > 0, F.split(line, _QUOTE_AWARE_COMMA, -1)
    ).otherwise(F.split(line, ",", -1))
    return F.transform(
        parts,
        lambda f: F.when(
            f.rlike('^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def null_if_token(value: Column) -> Column:
    """NULL when the field is one of the NULL spellings used by the extracts."""
    return F.when(~value.isin(NULL_TOKENS), value)


def extract_date_of(file_name: Column) -> Column:
    """The first ``YYYY-MM-DD`` in a file's name, wherever it stands; NULL without a real day. Folders do not count."""
    return F.regexp_extract(F.substring_index(file_name, "/", -1), _FILE_DATE, 1).try_cast("date")


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Extract files as text lines: ``file_name`` (the whole path), ``line_no`` from 1, and ``line``.

    ``paths`` are CSV files, folders of them or patterns; a missing one is an
    error. Large files are read in several parts at once. Each part's lines are
    counted, and a line's number is its place in the part after all earlier parts.
    """
    part = ["file_name", "part"]
    lines = stored(
        spark.read.text(paths).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        ),
        "extract_files",
    )
    counted = lines.groupBy(*part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    numbered = stored(counted.select(*part, (before + 1 - F.col("first")).alias("shift")), "extract_parts")
    return lines.join(numbered, part).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _field(name: str) -> Column:
    """The data field under header column ``name``; NULL if absent or cut short.

    An absent column has position 0, and ``get`` gives NULL outside the array.
    """
    return F.get(F.col("fields"), F.col(f"pos_{name}") - 1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and the position of every raw column."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("header")
    )
    return head.select(
        "file_name",
        "header",
        *[F.array_position("header", c).cast("int").alias(f"pos_{c}") for c in RAW_COLUMNS],
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields and the reason it is rejected, if any.

    Reasons, first that applies: ``missing_column`` (the header lacks a raw
    column), ``field_count`` (field count differs from the header's),
    ``bad_timestamp`` (not a NULL token and not a real ``YYYY-MM-DD HH:MM:SS``),
    ``bad_number`` (a measure that is neither a NULL token nor a decimal number).
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "line", split_fields(F.col("line")).alias("fields")
    )
    # Stored, so that the lines are joined by the headers' true size and not shuffled by file.
    joined = data.join(stored(headers(lines), "extract_headers"), "file_name", "left")
    missing = F.col("header").isNull() | F.exists(
        F.array(*[F.col(f"pos_{c}") for c in RAW_COLUMNS]), lambda p: p == 0
    )
    count_off = F.size("fields") != F.size("header")
    ts = _field("timestamp")
    bad_ts = F.coalesce(
        ~ts.isin(NULL_TOKENS)
        & ~(ts.rlike(_DATETIME) & F.try_to_timestamp(ts, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()),
        F.lit(False),
    )
    bad_num = F.lit(False)
    for m in MEASURES:
        v = _field(m)
        bad_num = bad_num | F.coalesce(~v.isin(NULL_TOKENS) & ~v.rlike(_NUMBER), F.lit(False))
    reason = (
        F.when(missing, "missing_column")
        .when(count_off, "field_count")
        .when(bad_ts, "bad_timestamp")
        .when(bad_num, "bad_number")
    )
    # ``readable``: bound by name with numeric measures; the timestamp is not checked.
    readable = ~missing & ~count_off & ~bad_num
    return joined.withColumns({"reason": reason, "readable": readable})


def typed_columns() -> list[Column]:
    """The eleven raw columns of a classified line, bound by header name."""
    out = []
    for c in RAW_COLUMNS:
        v = null_if_token(_field(c))
        out.append((v if c in TEXT_COLUMNS else v.try_cast("double")).alias(c))
    return out


def scan_extracts(lines: DataFrame, validate_timestamps: bool = False) -> DataFrame:
    """Readable data lines: file name, line number and the eleven raw columns.

    A line is readable when its file's header names all eleven raw columns,
    its field count matches the header and every measure is a number or a
    NULL token. The timestamp stays text as written and is not checked unless
    ``validate_timestamps`` is set, which keeps only lines the validation
    accepts (the set a validated load uses).
    """
    classified = classify_lines(lines)
    ok = classified.where(F.col("reason").isNull() if validate_timestamps else F.col("readable"))
    return ok.select("file_name", "line_no", *typed_columns())


def load_extract_folder(spark: SparkSession, paths: str | list[str], table: str) -> int:
    """Replace the raw table by the readable rows of CSV extract files, and return their number.

    ``paths`` are files or folders; a missing one is an error. Each row keeps its ``file_name`` (without folders)
    and ``extract_date``, the first date in that name. The new rows are written beside the old ones, and the table
    (see ``storage.read_published``) switches to them in one step: a load that fails leaves it as it was.
    """
    rows = scan_extracts(read_extract_files(spark, paths))
    name = F.url_decode(F.substring_index("file_name", "/", -1))
    return publish(rows.select(name.alias("file_name"), extract_date_of(name).alias("extract_date"), *RAW_COLUMNS), table)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines with file, line number, reason and text."""
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "reason", "line")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: accepted and rejected data lines."""
    return classify_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: extract day, data lines, lines repeating an earlier one, stations delivered."""
    head = stored(headers(lines).select("file_name", "pos_station_id"), "extract_headers")
    data = (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .select("file_name", "line", split_fields(F.col("line")).alias("fields"))
        .join(head, "file_name", "left")
    )
    station = null_if_token(_field("station_id"))
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_distinct("line").alias("distinct_lines"),
        F.count_distinct(station).alias("stations"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        extract_date_of(F.col("file_name")).alias("extract_date"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce(F.col("data_lines") - F.col("distinct_lines"), F.lit(0)).alias("repeated_lines"),
        F.coalesce("stations", F.lit(0)).alias("stations"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Files whose header is not exactly the eleven raw columns in order."""
    standard = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("h")
    )
    present_in_header = F.filter(standard, lambda c: F.array_contains(F.col("h"), c))
    standard_in_header_order = F.filter(F.col("h"), lambda c: F.array_contains(standard, c))
    return head.where(F.col("h") != standard).select(
        "file_name",
        F.filter(standard, lambda c: ~F.array_contains(F.col("h"), c)).alias("missing"),
        F.filter(F.col("h"), lambda c: ~F.array_contains(standard, c)).alias("extra"),
        (present_in_header != standard_in_header_order).alias("reordered"),
    )


def all_header_names(lines: DataFrame) -> list[str]:
    """Every column name of the headers that have all raw columns: these eleven, then extras by name.

    Only the distinct names (a handful) reach the driver. Headers that lack a raw column belong to files
    that are set aside whole, so their names do not count.
    """
    complete = F.forall(F.array(*map(F.lit, RAW_COLUMNS)), lambda c: F.array_contains("header", c))
    names = (
        headers(lines)
        .where(complete)
        .select(F.explode("header").alias("n"))
        .distinct()
        .collect()
    )
    extra = sorted({r["n"] for r in names} - set(RAW_COLUMNS) - {""})
    return RAW_COLUMNS + extra


def distinct_labels(names: list[str]) -> dict[str, str]:
    """A column label for each header name. Names that differ only in case get ``_2``, ``_3`` and so on."""
    labels: dict[str, str] = {}
    taken: set[str] = set()
    for name in names:
        label, n = name, 1
        while label.lower() in taken:
            n += 1
            label = f"{name}_{n}"
        taken.add(label.lower())
        labels[name] = label
    return labels


def scan_extracts_all_columns(lines: DataFrame, validate_timestamps: bool = False) -> DataFrame:
    """Accepted data lines keeping every header column, extras included.

    Raw measures are doubles; an extra column becomes a double when every
    non-NULL value in it is a number, and stays text otherwise; station_id,
    station_type and timestamp stay text.
    """
    names = all_header_names(lines)
    labels = distinct_labels(names)
    classified = classify_lines(lines)
    ok = classified.where(F.col("reason").isNull() if validate_timestamps else F.col("readable"))
    cols = []
    for n in names:
        pos = F.array_position("header", n)
        v = null_if_token(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))))
        cols.append(v.alias(labels[n]))
    # Stored, so that the lines are parsed once for the types and the rows.
    texts = stored(ok.select("file_name", "line_no", *cols), "extract_texts")
    names = list(labels.values())
    extras = [n for n in names if n not in RAW_COLUMNS]
    numeric = {}
    if extras:
        flags = texts.agg(
            *[
                F.bool_and(F.col(f"`{n}`").isNull() | F.col(f"`{n}`").rlike(_NUMBER)).alias(n)
                for n in extras
            ]
        ).first()
        numeric = {n: bool(flags[n]) if flags[n] is not None else False for n in extras}
    out = [F.col("file_name"), F.col("line_no")]
    for n in names:
        c = F.col(f"`{n}`")
        if n in TEXT_COLUMNS or (n in numeric and not numeric[n]):
            out.append(c.alias(n))
        else:
            out.append(c.try_cast("double").alias(n))
    return texts.select(*out)


# Reference SQL (DuckDB) over ``extract_lines`` for the file checks.
EXTRACT_SCHEMA_DRIFT_SQL = """
WITH h AS (SELECT file_name, string_split(line, ',') AS h FROM extract_lines WHERE line_no = 1),
s AS (SELECT ['station_id','station_type','timestamp','pm25','pm10','no2','o3','so2','co','temperature','humidity'] AS s)
SELECT file_name,
  list_filter(s, lambda x: NOT list_contains(h, x)) AS missing,
  list_filter(h, lambda x: NOT list_contains(s, x)) AS extra,
  list_filter(s, lambda x: list_contains(h, x)) <> list_filter(h, lambda x: list_contains(s, x)) AS reordered
FROM h, s WHERE h <> s
"""
