"""Mixing text sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capspark.llm.storage import saved

#: White space between words: space and the control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"
_STRETCH = 4096  # rows of a running total that one window holds
_RUN = 65536  # slots that one row is turned into


def word_count(text: Column) -> Column:
    """Runs of characters other than white space, without building a list of them; null texts have none."""
    started = F.regexp_replace(text, rf"^[{SPACE}]++", "")
    return F.coalesce(F.length(F.regexp_replace(started, rf"[^{SPACE}]++[{SPACE}]*+", "x")), F.lit(0)).cast("long")


def running_total(df: DataFrame, key: str, stretch: Column, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows of the same ``key`` before this one.

    Rows are in order of ``stretch`` and then ``order``.  Each stretch is summed by itself and moved by the total of
    those before it, so a key with a third of all rows isn't one task's work.
    """
    df = df.withColumn("_stretch", stretch)
    within = Window.partitionBy(key, "_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    moved = df.groupBy(key, "_stretch").agg(F.sum(value).alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(moved.drop("_sum"), [key, "_stretch"])
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long")).drop("_stretch", "_before", "_within"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``number``, ``source_size``, ``target``.

    Sources in code-point order, null last, have ``weights`` in turn.  They share ``share`` times all words by weight,
    none more than ``most`` times its own; what a source can't take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    # From the source that fills up first on: if those before it are full, each unit of weight gets ``level``.
    # The level rises up to the first source that doesn't fill up and falls after it, so its maximum is the level sought.
    full = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "number", "source_size", "target"))


def _shuffled(index: str, n: str, key: str) -> str:
    """SQL for the place of ``index`` in a pseudorandom order of 0 .. ``n`` - 1 that depends on ``key``.

    Three rounds of two steps that each map the range onto itself: the upper half of the bits is folded into the lower
    half wherever a power of two fits, then the index is multiplied by a prime that doesn't divide ``n`` and moved.
    """
    for turn in range(3):
        bits = f"(length(bin({n})) - 1)"
        folded = f"if({index} < shiftleft(1L, {bits}), {index} ^ shiftright({index}, greatest(1, {bits} div 2)), {index})"
        index = f"(({folded}) * if({n} % 1048573 = 0, 1048571L, 1048573L) + pmod(xxhash64({key}, {turn}), {n})) % {n}"
    return index


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 64, shard: int = 65536, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """A mix of ``docs`` in which each source has its target share of the words.

    ``docs`` needs ``doc_id`` (long, unique), ``source`` and ``text``; other columns are ignored.  Returns two tables.
    The sizes: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to take from the source).  The mix:
    ``shard``, ``slot``, ``pass`` (how often the source has been used up), ``doc_id``, ``start`` and ``words``, one row
    for each document's part of a block that was taken.  A null source is a source; null and wordless texts have size 0 and are never taken; an empty table gives
    two empty ones.  The same input and parameters give the same mix.

    Each source's words lie end to end in blocks of ``block``, and its target is as many slots.  Every slot draws its shard,
    so how many a source gives to each shard is a multinomial draw, while its total stays at the target; shards hold
    ``shard`` blocks on average.  A source's slots pass through all its blocks in pseudorandom order before any comes again,
    and none comes more than ``most`` times.
    """
    sizes = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    sized = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select("doc_id", "number", "size", "source_size", "target")
    placed = running_total(sized.where("size > 0"), "number", F.pmod(F.xxhash64("doc_id"), F.lit(_STRETCH)), "doc_id", "size", "at")
    parts = (placed.withColumn("block", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
             .selectExpr("number", "block", "doc_id", f"greatest(at, block * {block}) - at as start",
                         f"least(at + size, (block + 1) * {block}) - greatest(at, block * {block}) as words"))

    # Whole slots for each source: its share of the running total, rounded at both ends.
    blocks = F.ceil(F.col("source_size") / block)
    high = F.sum("wanted").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0))
    dealt = (targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("wanted", F.col("target") / F.col("source_size") * F.col("blocks"))
             .withColumn("high", F.round(high).cast("long")).withColumn("slots", F.expr("high - coalesce(lag(high) over (order by number), 0)"))
             .withColumn("shards", F.greatest(F.lit(1), F.round(F.max("high").over(Window.partitionBy()) / shard).cast("long"))).where("slots > 0"))
    # A few rows become all slots here: they are dealt out first, and their size before that mustn't choose the join.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (dealt.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_RUN})"))).repartition(tasks, "number", "run")
             .withColumn("slot", F.explode(F.expr(f"sequence(run * {_RUN}, least(slots, (run + 1) * {_RUN}) - 1)")))
             .withColumn("shard", F.expr(f"pmod(xxhash64({seed}, number, slot), shards)"))
             .withColumn("again", F.expr("slot div blocks")).where(F.col("again") < int(most)))
    chosen = slots.select("number", "shard", "slot", F.col("again").alias("pass"), F.expr(_shuffled("(slot % blocks)", "blocks", f"{seed}, number, again")).alias("block"))
    return sized.drop("number"), chosen.join(parts.hint("merge"), ["number", "block"]).select("shard", "slot", "pass", "doc_id", "start", "words")


def mixed_texts(docs: DataFrame, **settings: object) -> DataFrame:
    """The texts of ``mix_sources``: the rows of ``docs`` with what is taken of each ``text``.

    A document comes once for each run of words without a gap, in each pass over its source, so wholly taken texts come
    back unchanged.  Other columns are carried along; ``settings`` go to ``mix_sources``.
    """
    _, mix = mix_sources(docs, **settings)
    joined = """aggregate(parts, cast(array() as array<struct<start: bigint, end: bigint>>), (runs, s) ->
        if(size(runs) > 0 and element_at(runs, -1).end = s.start,
           concat(slice(runs, 1, size(runs) - 1), array(struct(element_at(runs, -1).start as start, s.start + s.words as end))),
           concat(runs, array(struct(s.start as start, s.start + s.words as end)))))"""
    passes = mix.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"))
    runs = passes.withColumn("_runs", F.expr(joined)).groupBy("doc_id").agg(F.flatten(F.collect_list("_runs")).alias("_runs"))
    # Each word with the white space after it; the first also has what comes before it.
    word = rf"(?:^[{SPACE}]*+)?[^{SPACE}]++[{SPACE}]*+".replace("\\", "\\\\")
    pieces = f"""transform(_runs, r -> if(r.start = 0 and r.end = size(_words), text,
        array_join(slice(_words, cast(r.start + 1 as int), cast(r.end - r.start as int)), '')))"""
    return (docs.join(runs, "doc_id").withColumn("_words", F.expr(f"regexp_extract_all(text, '{word}', 0)"))
            .withColumn("text", F.explode(F.expr(pieces))).select(docs.columns))
