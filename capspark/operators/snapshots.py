"""Two inventories compared, usage that both inventory and ledger count, and the inventory's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capspark.functions.clock import ntz
from capspark.functions.parsing import lenient_size
from capspark.operators.inventory import SIZE_COLUMNS, in_scope
from capspark.schemas import DEFAULT_BASELINE_AT, DEFAULT_SCOPE, DELTA_COLUMN, INVENTORY, RESOURCES, SUM_DELTA, Scope

#: ``copies`` equal rows of an inventory, and when they were valid.
VERSIONS = T.StructType([*INVENTORY.fields, T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
                         T.StructField("copies", T.LongType())])
_REPEAT_STEP = 1 << 16


def _sizes(inv: DataFrame, scope: Scope) -> DataFrame:
    """Name, whether the row counts, and its cores, MB and GB (0 out of scope)."""
    return inv.select("assetuniquename", in_scope(scope).alias("counts"),
                      *(F.when(in_scope(scope), lenient_size(c)).otherwise(0).cast(SUM_DELTA).alias(r) for r, c in zip(RESOURCES, SIZE_COLUMNS)))


def usage_counted_twice(inv: DataFrame, baseline: DataFrame, current: DataFrame, baseline_at: dt.datetime = DEFAULT_BASELINE_AT,
                        scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Servers whose inventory grew or shrank since ``baseline`` by what the ledger still counts as open.

    ``current`` is the ledger with its marks applied.  Of an inventory change, what was reconciled since is settled; the
    rest was counted twice as far as open deltas go the same way.  All sides are stacked and summed by name, so a server
    with very many events costs no more than others after the first aggregation.
    """
    zero = F.lit(0).cast(SUM_DELTA)

    def side(rows: DataFrame, kind: str, sign: int = 1) -> DataFrame:
        return rows.select("assetuniquename", *((sign * F.col(r) if k == kind else zero).cast(SUM_DELTA).alias(f"{r}_{k}")
                                                for r in RESOURCES for k in ("change", "settled", "open")))

    deltas = current.select("assetuniquename", "reconciled", "reconciled_at", *(F.coalesce(c, F.lit(0)).alias(r) for r, c in DELTA_COLUMN.items()))
    every = (side(_sizes(inv, scope), "change").union(side(_sizes(baseline, scope), "change", -1))
             .union(side(deltas.where(F.col("reconciled") & (F.col("reconciled_at") >= ntz(baseline_at))), "settled"))
             .union(side(deltas.where(~F.col("reconciled")), "open")))
    sums = every.where("assetuniquename is not null").groupBy("assetuniquename").agg(*(F.sum(c).cast(SUM_DELTA).alias(c) for c in every.columns[1:]))
    each = F.array(*(F.struct(F.lit(r).alias("resource"), F.col(f"{r}_change").alias("inventory_change"), F.col(f"{r}_settled").alias("settled_deltas"),
                              F.col(f"{r}_open").alias("open_deltas")) for r in RESOURCES))
    rest = "inventory_change - settled_deltas"
    twice = F.expr(f"""case when least(inventory_change, {rest}, open_deltas) > 0 then least(inventory_change, {rest}, open_deltas)
                            when greatest(inventory_change, {rest}, open_deltas) < 0 then greatest(inventory_change, {rest}, open_deltas) else 0 end""")
    return sums.select("assetuniquename", F.inline(each)).withColumn("counted_twice", twice.cast(SUM_DELTA)).where("counted_twice <> 0")


def baseline_changes(older: DataFrame, newer: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per resource, the baseline of two inventories and what each cause adds to the one to give the other.

    A server has one cause, even if it was also resized; 'before' plus all causes gives 'after'.
    """
    sides = [_sizes(rows, scope).withColumn("new", F.lit(new)) for rows, new in ((older, False), (newer, True))]
    new, counts = F.col("new"), F.col("counts")
    names = sides[0].union(sides[1]).groupBy("assetuniquename").agg(
        F.max(~new).alias("was"), F.max(new).alias("is"), F.max(~new & counts).alias("counted"), F.max(new & counts).alias("counts"),
        *(F.sum(F.when(new if k == "after" else ~new, F.col(r)).otherwise(0)).cast(SUM_DELTA).alias(f"{r}_{k}") for r in RESOURCES for k in ("before", "after")))
    cause = "case when not was then 'added' when not is then 'removed' when not counted then 'entered_scope' when not counts then 'left_scope' else 'resized' end"

    def step(name: str, amount: str) -> str:
        return f"struct({name} step, {', '.join(f'cast({amount.format(r=r)} as {SUM_DELTA.simpleString()}) {r}' for r in RESOURCES)})"
    steps = names.selectExpr(f"inline(array({step("'before'", '{r}_before')}, {step(cause, '{r}_after - {r}_before')}, {step("'after'", '{r}_after')}))")
    # Steps that no server takes are reported as well.
    every = "explode(array('before', 'added', 'removed', 'entered_scope', 'left_scope', 'resized', 'after')) step"
    none = names.sparkSession.range(1).selectExpr(every).select("step", *(F.lit(0).cast(SUM_DELTA).alias(r) for r in RESOURCES))
    totals = steps.union(none).groupBy("step").agg(*(a for r in RESOURCES for a in (F.count(F.when(F.col(r) != 0, 1)).alias(f"{r}_servers"),
                                                                                   F.sum(r).cast("double").alias(f"{r}_amount"))))
    return totals.select("step", F.inline(F.array(*(F.struct(F.lit(r).alias("resource"), F.col(f"{r}_servers").alias("servers"),
                                                             (F.col(f"{r}_amount") / (1024.0 if r == "RAM" else 1.0)).alias("amount")) for r in RESOURCES)))
                         ).select("resource", "step", "servers", "amount")


def next_versions(valid: DataFrame, snapshot: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows valid until the ``snapshot`` of time ``at``, ended there where it lacks them, and those it brings.

    Rows are the same when all columns are, NULL included.  Equal rows are one row with their number; when some of them
    end, the newest do first.
    """
    same = Window.partitionBy(*INVENTORY.names)
    found = snapshot.groupBy(*INVENTORY.names).agg(F.count(F.lit(1)).alias("found")).withColumn("valid_from", ntz(at)).withColumn("copies", F.lit(None).cast("long"))
    rows = valid.drop("valid_to").withColumn("found", F.lit(0)).unionByName(found)
    older = same.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.sum("found").over(same) - F.coalesce(F.sum("copies").over(older), F.lit(0)), F.lit(0))
    rows = rows.withColumn("left", F.least(left, "copies"))
    both = F.array(F.struct(F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.col("left").alias("copies")),
                   F.struct(ntz(at).alias("valid_to"), (F.col("copies") - F.col("left")).alias("copies")))
    return rows.select(*INVENTORY.names, "valid_from", F.inline(both)).where("copies > 0")


def repeated(versions: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, built in steps that fit in memory however many there are."""
    steps = versions.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(_REPEAT_STEP).cast("long"))))
    return steps.withColumn("_copy", F.explode(F.sequence("_from", F.least("copies", F.col("_from") + (_REPEAT_STEP - 1))))).drop("copies", "_from", "_copy")
