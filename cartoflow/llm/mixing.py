"""Mix documents of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartoflow.llm.tables import aside, content_key, read_table, running_total, saved, spread_out, word_count

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated so many times at most.
MAX_PASSES = 3
#: Words in a block, at most; the schedule hands out whole blocks.
BLOCK_WORDS = 128
#: Golden ratio as a fraction of PERIOD: multiples spread evenly over the circle.
STEP, PERIOD = 1327217885, 1 << 31
#: Ranges that the shuffled order of a source and the schedule are cut into.
CELLS = 4096


def source_targets(units: DataFrame) -> DataFrame:
    """One row per source: its number, size and target in words.

    Targets follow WEIGHTS and sum to all words. A source stops at
    MAX_PASSES times its size; what it leaves goes to the others by weight.
    """
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    everything = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("cap", F.col("source_size") * MAX_PASSES).withColumn(
        "total", F.sum("source_size").over(everything)).withColumn("weights", F.sum("weight").over(everything))
    fill = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(fill), F.lit(0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(fill), F.lit(0)))
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(
        everything))
    return rows.withColumn("target", F.least(F.col("weight") * F.col("level"), F.col("cap").cast("double"))).select(
        "source", "source_no", "source_size", "target")


def with_turns(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add each source's number of ``blocks``, all of one size, its ``turns`` and the turns of sources before it."""
    rows = sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    turns = F.greatest(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), F.lit(1))
    before = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("turns", F.when(F.col("source_size") > 0, turns).otherwise(0)).withColumn(
        "turns_before", F.coalesce(F.sum("turns").over(before), F.lit(0)))


def schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The order in which the mix takes blocks: (slot, source_no, block, lap).

    Slot n gets the point frac(n * golden ratio). In the order of their
    points, slots go to the sources by their turns, so each source has
    exactly its turns and every stretch of the schedule is close to the
    target weights. Blocks start again when a source is used up.
    """
    turns = sources.agg(F.sum("turns")).first()[0] or 0
    point = F.col("slot") % PERIOD * STEP % PERIOD
    slots = spark.range(turns).withColumnRenamed("id", "slot").withColumn("point", point)
    slots = saved(running_total(slots, [], F.floor(F.col("point") / (PERIOD // CELLS)), ["point", "slot"], F.lit(1), "rank"))
    width = max(-(-turns // CELLS), 1)
    last = F.col("turns_before") + F.col("turns") - 1
    shares = sources.where("turns > 0").select("source_no", "turns_before", last.alias("last"), "blocks", F.explode(
        F.sequence(F.floor(F.col("turns_before") / width), F.floor(last / width))).alias("cell"))
    slots = slots.withColumn("cell", F.floor(F.col("rank") / width)).join(shares, "cell").where(
        F.col("rank").between(F.col("turns_before"), F.col("last")))
    slots = running_total(slots, ["source_no"], F.floor(F.col("slot") / 65536), ["slot"], F.lit(1), "turn")
    return slots.select("slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"),
                        F.floor(F.col("turn") / F.col("blocks")).alias("lap"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
        block_words: int = BLOCK_WORDS, by_weight: bool = True) -> DataFrame:
    """Words that the mix takes of each document.

    Documents of a source are lined up in a shuffled order that depends on
    their content alone, cut into blocks of equal words and joined with the
    schedule. Gives (doc_id, source, size, source_size, target, taken, slot,
    key, start), one row per input row; ``slot`` is the first slot that takes
    some of the document, null for none, ``key`` the row's content key and
    ``start`` the number of words before it in its source. Targets follow the
    weights, or without ``by_weight`` the sizes. Every source with words has a turn. Documents without words are never taken. A null source is a source of its own.
    """
    units = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        content_key(F.col(doc_id), F.col(source), F.col(text)).alias("key")))
    targets = source_targets(units)
    sources = saved(with_turns(targets if by_weight else targets.withColumn("target", F.col("source_size")), block_words))
    times = saved(schedule(docs.sparkSession, sources).groupBy("source_no", "block").agg(
        F.count("*").alias("times"), F.min("slot").alias("first")))
    rows = units.withColumnRenamed("source", "name").join(
        sources.select("source", "source_no", "source_size", "target", "blocks"), F.col("name").eqNullSafe(F.col("source"))).drop("name")
    placed = saved(running_total(rows.where("size > 0"), ["source_no"], F.pmod(F.col("key.a"), F.lit(CELLS)), ["key"],
                                 F.col("size"), "start"))
    end = F.col("start") + F.col("size")
    # The first ``longer`` blocks have one word more than the others.
    placed = placed.withColumn("words", F.expr("source_size div blocks")).withColumn("longer", F.expr("source_size % blocks"))

    def block_of(word):
        return F.when(word < F.col("longer") * (F.col("words") + 1), F.floor(word / (F.col("words") + 1))).otherwise(
            F.floor((word - F.col("longer")) / F.col("words")))

    def start_of(block):
        return block * F.col("words") + F.least(block, F.col("longer"))

    parts = placed.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(end - 1))))
    inside = F.least(end, start_of(F.col("block") + 1)) - F.greatest(F.col("start"), start_of(F.col("block")))
    keys = ["doc_id", "source", "size", "source_size", "target", "key"]
    taken = parts.withColumn("inside", inside).join(times, ["source_no", "block"], "left").groupBy(
        *keys, "source_no", "start").agg(F.sum(F.col("inside") * F.coalesce("times", F.lit(0))).cast("long").alias("taken"),
        F.min("first").alias("slot"))
    return taken.select(*keys, "taken", "slot", "start").unionByName(
        rows.where("size = 0").select(*keys, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("slot"), F.lit(None).cast("long").alias("start")))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: a document comes as often as the share of its words rounds to.

    The first document of each source comes at least once.
    """
    copies = mix(docs, text, source, doc_id).where("taken > 0").groupBy(F.col("key").alias("mix_key")).agg(
        F.greatest(F.round(F.sum("taken") / F.sum("size")), F.max(F.col("start") == 0).cast("int")).cast("int").alias("copies")).where("copies > 0")
    doc = F.col("doc")
    rows = aside(docs).join(copies, content_key(doc[doc_id], doc[source], doc[text]) == F.col("mix_key"))
    return spread_out(rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def in_schedule(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``slot`` and ``n_words``: their order in a schedule that takes all sources in proportion, and their size.

    Documents without words come first. If ``docs`` has a column ``slot`` or
    ``n_words``, the new one ends in ``_2``. Slots are worked out once and
    joined by a key, so that steps which need no text move none.
    """
    slots = saved(mix(docs, text, source, doc_id, by_weight=False).groupBy(F.col("key").alias("mix_key")).agg(
        F.min("slot").alias("slot"), F.max("size").alias("size")))
    doc = F.col("doc")
    rows = aside(docs).withColumn("doc_key", content_key(doc[doc_id], doc[source], doc[text]))
    return spread_out(rows.join(slots, F.col("doc_key") == F.col("mix_key")), docs,
                      slot=F.coalesce("slot", F.lit(0)), n_words=F.col("size"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: (doc_id, size, source_size, target, taken, slot)."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "slot")
