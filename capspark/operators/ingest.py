"""Ingest: clean uploaded records and form requests into ledger rows.

New rows are flagged pending when no inventory row carries their exact server
name (one existence join against distinct inventory names) and receive ids
above every existing ledger id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capspark.functions.parsing import is_plain_decimal, lenient_number, parse_upload_time, strip_whitespace
from capspark.operators.inventory import inventory_names
from capspark.operators.ordering import with_consecutive_ids
from capspark.schemas import DELTA
from capspark.sources.uploads import parse_uploads, read_event_uploads


# -- uploads -----------------------------------------------------------------

def clean_csv_events(raw: DataFrame) -> DataFrame:
    """Keep records whose date parses; numbers that are empty or not plain
    decimals become 0; units stay as uploaded (RAM in GB)."""
    return raw.select(
        "upload_id", "line_no",
        parse_upload_time("date").alias("event_time"),
        F.col("server"),
        lenient_number("cpu").alias("cpu"),
        lenient_number("ram").alias("ram_gb"),
        lenient_number("storage").alias("storage_gb"),
    ).filter(F.col("event_time").isNotNull())


def upload_validation(files: DataFrame) -> DataFrame:
    """Per file: accepted or the reason it is rejected, its data rows and how
    many of them would import (their date parses)."""
    parsed = parse_uploads(files)
    importable = F.size(F.filter(
        "records", lambda r: parse_upload_time(F.get(r, F.col("_pos_date") - 1)).isNotNull()))
    return parsed.select(
        "upload_id", "file_name", "accepted", "reason",
        F.when(F.col("accepted"), F.size("records")).otherwise(F.lit(0)).cast("bigint").alias("data_rows"),
        F.when(F.col("accepted"), importable).otherwise(F.lit(0)).cast("bigint").alias("imported_rows"),
    )


def upload_row_issues(raw: DataFrame) -> DataFrame:
    """One row per record and field whose value was dropped or coerced."""
    def number_issue(name: str) -> Column:
        text = strip_whitespace(name)
        return (F.when(F.col(name).isNull() | (text == ""), F.lit("blank"))
                .when(~is_plain_decimal(text), F.lit("bad_number")))

    issues = F.array(
        F.struct(F.lit("date").alias("field"),
                 F.when(parse_upload_time("date").isNull(), F.lit("bad_date")).alias("issue"),
                 F.col("date").alias("raw_value")),
        F.struct(F.lit("server").alias("field"),
                 F.when(F.col("server").isNull(), F.lit("blank")).alias("issue"),
                 F.col("server").alias("raw_value")),
        *[F.struct(F.lit(n).alias("field"), number_issue(n).alias("issue"), F.col(n).alias("raw_value"))
          for n in ("cpu", "ram", "storage")],
    )
    return (
        raw.select("upload_id", "line_no", F.inline(issues))
        .filter(F.col("issue").isNotNull())
        .select("upload_id", "line_no", "field", "issue", "raw_value")
    )


# -- form requests -----------------------------------------------------------

def reject_reason() -> Column:
    """'server_required' for a NULL or whitespace-only server, else 'no_delta'
    when every delta is NULL or 0, else NULL."""
    blank_server = F.col("server").isNull() | F.col("server").rlike(r"^\s*$")
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) == 0
    return (F.when(blank_server, F.lit("server_required"))
            .when(zero("cpu") & zero("ram") & zero("storage"), F.lit("no_delta")))


def validate_manual_events(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "server", reject_reason().alias("reject_reason"))


def to_ledger_units(requests: DataFrame, *more: Column) -> DataFrame:
    """Form values in ledger units: RAM GB to MB, NULL as 0, four decimals
    (a value too large for the ledger's decimal becomes NULL rather than failing the batch).
    ``more`` columns are carried along."""
    def delta(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0)).try_cast(DELTA)
    return requests.select(
        "request_id",
        F.col("server").alias("assetuniquename"),
        delta(F.col("cpu")).alias("cpu_delta"),
        delta(F.col("ram") * 1024.0).alias("ram_delta_gb"),
        delta(F.col("storage")).alias("storage_delta_gb"),
        *more,
    )


def flag_pending_inventory(rows: DataFrame, inv: DataFrame, name_col: str = "server") -> DataFrame:
    """Add ``pending_inventory``: true when no inventory row, in scope or not,
    has exactly this name (NULL is always pending).  The row count never changes."""
    names = inventory_names(inv).withColumnRenamed("assetuniquename", "_inv_name").hint("rebalance")
    joined = rows.join(names, F.col(name_col) == F.col("_inv_name"), "left")
    return joined.withColumn("pending_inventory", F.col("in_inventory").isNull()).drop("_inv_name", "in_inventory")


def with_new_ids(rows: DataFrame, first_id: int, order: list[Column] | None = None) -> DataFrame:
    """Give each row a unique id from ``first_id`` up, following ``order`` when given."""
    return with_consecutive_ids(rows, "id", start=first_id, order=order)


def _ledger_rows(df: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger columns for new rows of ``source``: open, not reconciled."""
    return df.select(
        *keep,
        F.col("id").cast("bigint").alias("id"), "assetuniquename", "cpu_delta", "ram_delta_gb", "storage_delta_gb",
        F.lit(source).alias("source"), F.col("event_time").cast("timestamp_ntz").alias("event_time"),
        "pending_inventory", F.lit(False).alias("reconciled"),
        F.lit(None).cast("timestamp_ntz").alias("reconciled_at"), F.lit(None).cast("string").alias("reconciled_by"),
    )


def submit_manual_events(requests: DataFrame, inv: DataFrame, first_id: int) -> DataFrame:
    """Accepted requests as MANUAL ledger rows (request_id first), ids in submit order."""
    accepted = requests.filter(reject_reason().isNull())
    units = to_ledger_units(accepted, F.col("submitted_at").alias("event_time"))
    flagged = flag_pending_inventory(units, inv, "assetuniquename")
    with_ids = with_new_ids(flagged, first_id, order=[F.col("event_time").asc_nulls_last(), F.col("request_id")])
    return _ledger_rows(with_ids, "MANUAL", keep=("request_id",))


def import_csv_rows(files: DataFrame, inv: DataFrame, first_id: int) -> DataFrame:
    """Ledger rows for every kept record of every accepted file: RAM GB to MB,
    source 'CSV', pending when the server is unknown, new ids in file and line
    order.  ``upload_id`` is kept first so each file can be committed whole."""
    clean = clean_csv_events(read_event_uploads(files))
    units = clean.select(
        "upload_id", "line_no", "event_time",
        F.col("server").alias("assetuniquename"),
        F.col("cpu").try_cast(DELTA).alias("cpu_delta"),
        (F.col("ram_gb") * 1024.0).try_cast(DELTA).alias("ram_delta_gb"),
        F.col("storage_gb").try_cast(DELTA).alias("storage_delta_gb"),
    )
    flagged = flag_pending_inventory(units, inv, "assetuniquename")
    with_ids = with_new_ids(flagged, first_id, order=[F.col("upload_id"), F.col("line_no")])
    return _ledger_rows(with_ids, "CSV", keep=("upload_id",))


__all__ = [
    "clean_csv_events", "upload_validation", "upload_row_issues", "validate_manual_events",
    "to_ledger_units", "flag_pending_inventory", "submit_manual_events", "import_csv_rows", "with_new_ids",
]
