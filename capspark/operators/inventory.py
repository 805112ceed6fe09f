"""Inventory operators: scope, numeric sizes, baseline, listing and quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capspark.functions.parsing import is_plain_decimal, lenient_size, size_problem, strict_size, strip_whitespace
from capspark.operators.ordering import with_consecutive_ids
from capspark.schemas import DEFAULT_SCOPE, Scope

SIZE_COLUMNS = ("servercores", "servermemory", "totaldisk")


def scope_condition(scope: Scope = DEFAULT_SCOPE) -> Column:
    """Exact-text scope test as a filter; NULL never matches.  Left bare so the
    comparisons reach the Parquet scan as pushed filters."""
    return (
        F.col("assetstatus").isin(list(scope.statuses))
        & (F.col("assetlocation") == F.lit(scope.location))
        & (F.col("assettype") == F.lit(scope.asset_type))
    )


def in_scope(scope: Scope = DEFAULT_SCOPE) -> Column:
    """The scope verdict as a value: false rather than NULL."""
    return F.coalesce(scope_condition(scope), F.lit(False))


def inventory_scope(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows inside the capacity scope, all columns and repeats kept."""
    return inv.filter(scope_condition(scope))


def inventory_sizes_strict(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Numeric sizes of in-scope rows; malformed size text fails the job."""
    return inventory_scope(inv, scope).select(
        "assetuniquename",
        strict_size("servercores", "servercores").alias("cores"),
        strict_size("servermemory", "servermemory").alias("memory_mb"),
        strict_size("totaldisk", "totaldisk").alias("disk_gb"),
    )


def inventory_sizes_lenient(inv: DataFrame) -> DataFrame:
    """Numeric sizes of every row; NULL, blank or unusable text reads as 0."""
    return inv.select(
        "assetuniquename",
        lenient_size("servercores").alias("cores"),
        lenient_size("servermemory").alias("memory_mb"),
        lenient_size("totaldisk").alias("disk_gb"),
    )


def inventory_baseline(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row: cores, RAM in GB and storage in GB summed over in-scope rows.

    Sums run in decimal; memory is converted to GB after the sum, as a double.
    """
    sizes = inventory_sizes_strict(inv, scope)
    return sizes.agg(
        F.coalesce(F.sum("cores"), F.lit(0)).cast("double").alias("cpu"),
        (F.coalesce(F.sum("memory_mb"), F.lit(0)).cast("double") / 1024.0).alias("ram_gb"),
        F.coalesce(F.sum("disk_gb"), F.lit(0)).cast("double").alias("storage_gb"),
    )


def chosen_inventory_rows(inv: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL name, the row a lookup uses: first by IP, cores, memory and
    disk as binary text, NULLs last.

    A grouped ``min`` of a struct keeps this a partial (map-side) aggregation,
    so a name held by many rows costs no more than a name held by one.
    """
    keys = ["assetipaddress", *SIZE_COLUMNS]
    parts = []
    for k in keys:
        parts += [F.col(k).isNull().alias(f"_{k}_null"), F.col(k)]
    parts += [F.col(c) for c in extra]
    chosen = F.min(F.struct(*parts)).alias("_chosen")
    return (
        inv.filter(F.col("assetuniquename").isNotNull())
        .groupBy("assetuniquename")
        .agg(chosen)
        .select("assetuniquename", *[F.col(f"_chosen.{c}").alias(c) for c in keys + list(extra)])
    )


def inventory_names(inv: DataFrame) -> DataFrame:
    """Distinct non-NULL server names, with ``in_inventory`` true, for existence joins."""
    return (
        inv.select("assetuniquename").filter(F.col("assetuniquename").isNotNull()).distinct()
        .withColumn("in_inventory", F.lit(True))
    )


def inventory_listing(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope assets ordered by name (binary, NULLs last) with display values.

    Texts are raw with NULL shown as 'N/A'; RAM is MB / 1024 rounded to two
    decimals (halves away from zero), 0 when blank or NULL.
    """
    rows = inventory_scope(inv, scope)
    order = [F.col(c).asc_nulls_last() for c in
             ("assetuniquename", "assetipaddress", *SIZE_COLUMNS, "assetstatus", "assetlocation", "assettype")]
    numbered = with_consecutive_ids(rows, "position", order=order)
    memory = strict_size("servermemory", "servermemory")
    ram_gb = F.coalesce(F.round(memory * F.lit(0.0009765625).cast("decimal(10,10)"), 2), F.lit(0)).cast("double")
    na = F.lit("N/A")
    return numbered.select(
        F.col("position").cast("bigint"),
        F.coalesce("assetuniquename", na).alias("server_name"),
        F.coalesce("assetipaddress", na).alias("ip_address"),
        F.coalesce("servercores", na).alias("cpu_cores"),
        ram_gb.alias("ram_gb"),
        F.coalesce("totaldisk", na).alias("storage_gb"),
        F.coalesce("assetstatus", na).alias("status"),
    )


def inventory_scope_summary(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows and distinct names per exact (status, location, type), with the scope verdict."""
    keys = ["assetstatus", "assetlocation", "assettype"]
    per_name = inv.groupBy(*keys, "assetuniquename").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_name.groupBy(*keys)
        .agg(F.sum("_rows").cast("bigint").alias("row_count"),
             F.count("assetuniquename").cast("bigint").alias("distinct_names"))
        .withColumn("in_scope", in_scope(scope))
    )


def inventory_baseline_by_location(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Running servers per location (any location): lenient size sums and the
    count of size texts that are neither NULL, blank nor a plain decimal number."""
    running = inv.filter(F.col("assetstatus").isin(list(scope.statuses)) & (F.col("assettype") == scope.asset_type))
    def unusable_text(c: str) -> Column:
        text = strip_whitespace(c)
        return F.when(text.isNotNull() & (text != "") & ~is_plain_decimal(text), 1).otherwise(0)

    unusable = sum((unusable_text(c) for c in SIZE_COLUMNS), F.lit(0))
    return running.groupBy("assetlocation").agg(
        F.count(F.lit(1)).cast("bigint").alias("assets"),
        F.sum(lenient_size("servercores")).cast("double").alias("cpu"),
        (F.sum(lenient_size("servermemory")).cast("double") / 1024.0).alias("ram_gb"),
        F.sum(lenient_size("totaldisk")).cast("double").alias("storage_gb"),
        F.sum(unusable).cast("bigint").alias("unusable_sizes"),
    )


def inventory_duplicate_names(inv: DataFrame) -> DataFrame:
    """Names on two or more rows: row count, distinct full rows and the row lookups use."""
    all_cols = inv.columns
    distinct_rows = inv.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    keys = ["assetipaddress", *SIZE_COLUMNS]
    parts = []
    for k in keys:
        parts += [F.col(k).isNull().alias(f"_{k}_null"), F.col(k)]
    parts += [F.col("assetstatus").isNull().alias("_assetstatus_null"), F.col("assetstatus")]
    return (
        distinct_rows.filter(F.col("assetuniquename").isNotNull())
        .groupBy("assetuniquename")
        .agg(F.sum("_copies").cast("bigint").alias("row_count"),
             F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
             F.min(F.struct(*parts)).alias("_chosen"))
        .filter(F.col("row_count") >= 2)
        .select("assetuniquename", "row_count", "distinct_rows",
                *[F.col(f"_chosen.{c}").alias(c) for c in keys + ["assetstatus"]])
    )


def inventory_size_quality(inv: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Row counts of NULL, blank, malformed and padded size texts per column and scope."""
    problems = F.array(*[
        F.struct(F.lit(c).alias("column_name"), size_problem(c).alias("problem")) for c in SIZE_COLUMNS
    ])
    return (
        inv.select(in_scope(scope).alias("in_scope"), F.explode(problems).alias("p"))
        .filter(F.col("p.problem").isNotNull())
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.problem").alias("problem"), "in_scope")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
