"""Uploaded change files: header checks and CSV records, parsed inside Spark.

Each file is one row holding its whole text.  The text is split into lines
and tokenized with Spark's array functions in the task that reads the row, so
files are parsed in parallel and nothing is shuffled until the rows are joined
or aggregated downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_FIELDS = ("date", "server", "cpu", "ram", "storage")

# The binary file source's columns, declared so it can be read as a stream.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# One CSV field preceded by its comma: a double-quoted field (doubled quotes
# inside) or a run of non-comma characters.  Lines are prefixed with a comma.
# The quoted form is written as runs of non-quotes with possessive quantifiers,
# so a note thousands of characters long needs no backtracking stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_LINE_BREAK = r"\r?\n"


def _unquote(field: Column) -> Column:
    """Remove surrounding quotes and unescape doubled quotes; empty becomes NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def _tokens(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Per file: accepted flag, rejection reason, the position of each required
    field in the header and the tokenized records.

    Blank lines are skipped; the first remaining line is the header.  Header
    names compare case-insensitively but untrimmed, so a leading space or a
    byte-order mark rejects the file.
    """
    lines = F.filter(F.split(F.coalesce(F.col("body"), F.lit("")), _LINE_BREAK), lambda ln: ln != "")
    parsed = files.select("upload_id", "file_name", F.transform(lines, _tokens).alias("_rows"))
    header = F.transform(F.element_at(F.col("_rows"), 1), lambda h: F.lower(h))
    has_header = F.size("_rows") > 0
    parsed = parsed.select(
        "upload_id", "file_name",
        F.size("_rows").alias("_lines"),
        F.when(has_header, F.size(F.element_at(F.col("_rows"), 1))).otherwise(F.lit(0)).alias("_width"),
        F.when(F.size("_rows") > 1, F.slice("_rows", 2, F.size("_rows") - 1))
        .otherwise(F.array().cast("array<array<string>>")).alias("records"),
        *[F.when(has_header, F.array_position(header, name)).otherwise(F.lit(0)).cast("int").alias(f"_pos_{name}")
          for name in REQUIRED_FIELDS],
    )
    missing = sum((F.when(F.col(f"_pos_{n}") == 0, 1).otherwise(0) for n in REQUIRED_FIELDS), F.lit(0)) > 0
    too_wide = F.exists("records", lambda r: F.size(r) > F.col("_width"))
    reason = (
        F.when(F.col("_lines") == 0, F.lit("empty_file"))
        .when(missing, F.lit("missing_headers"))
        .when(too_wide, F.lit("bad_record"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _field(record: Column, name: str) -> Column:
    return F.get(record, F.col(f"_pos_{name}") - 1)


def read_event_uploads(files: DataFrame) -> DataFrame:
    """One row per data record of an accepted file: upload_id, 1-based line_no
    and the five required fields as raw text (NULL where empty or missing)."""
    # Rejected files explode to nothing.  A filter on ``accepted`` would be pushed
    # below the parsing projection and re-run the tokenizer once per use.
    kept = F.when(F.col("accepted"), F.col("records")).otherwise(F.array().cast("array<array<string>>"))
    exploded = parse_uploads(files).select("upload_id", *[f"_pos_{n}" for n in REQUIRED_FIELDS],
                                           F.posexplode(kept).alias("_i", "_rec"))
    return exploded.select(
        "upload_id",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        *[_field(F.col("_rec"), n).alias(n) for n in REQUIRED_FIELDS],
    )


def upload_files_from_folder(spark, folder: str, glob: str = "*.csv") -> DataFrame:
    """CSV files lying in ``folder`` as upload rows (upload_id, file_name, uploaded_at, body).

    Each file is read whole by Spark's binary file source, so one file is one
    row exactly as in the ``upload_files`` table; the id is a stable hash of the
    file's path.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return as_upload_rows(raw)


def as_upload_rows(raw: DataFrame) -> DataFrame:
    """Binary-file rows (path, modificationTime, content) as upload rows; a
    leading byte-order mark is kept so the header rule can reject it.  A file that
    isn't UTF-8 has a NULL body, which the import report rejects."""
    return raw.select(
        F.xxhash64("path").alias("upload_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def upload_stream_from_folder(spark, folder: str, glob: str = "*.csv", max_files: int | None = None) -> DataFrame:
    """A stream of upload rows, one per CSV file landing in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return as_upload_rows(reader.load(folder))
