"""Link documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartoflow.llm.graph import components
from cartoflow.llm.packets import bucket_count, deal, expand, squeeze
from cartoflow.llm.tables import read_table, saved
from cartoflow.llm.words import blocks, joined_codes, word_codes

#: Words in a shingle, and percent of their union that two linked sets share.
WORDS, PERCENT = 5, 80
#: Shingles that a map task gathers before it sends packets, and text bytes that it reads at once.
GATHERED, BLOCK_BYTES = 300_000, 500_000
#: Shingles of the texts that are searched together, about; a text with over LONG of them is searched by itself.
CHUNK, LONG = 100_000, 25_000
#: Texts that have one of their so many rarest common shingles in common are likely relatives.
RELATIVES = 4
#: Texts of each group of likely relatives that all others are compared with first.
CENTRES = 4
#: Shared shingles are told apart by so many marks when texts are sent to other chunks; equal marks only send a text in vain.
MARKS = 4096
#: Broadcast the keys of repeated texts up to so many; beyond it they are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and the text of each.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = word_codes(texts)
    sizes = np.diff(found.first)
    doc = found.text_of_word()
    codes = joined_codes(found.codes, words)
    inside = doc[:len(codes)] == doc[words - 1:] if len(codes) else np.empty(0, bool)
    codes, docs = codes[inside], doc[:len(codes)][inside]
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    if len(short):
        whole = [joined_codes(found.codes[found.first[i]:found.first[i + 1]], sizes[i])[0] ^ np.uint64(sizes[i]) for i in short]
        codes, docs = np.append(codes, np.array(whole, np.uint64)), np.append(docs, short)
    order = np.lexsort((codes, docs))
    codes, docs = codes[order], docs[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (docs[1:] != docs[:-1])
    return codes[new], docs[new]


def _owners(codes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of shingle and text, by shingle, and whether the shingle has several texts."""
    order = np.lexsort((owners, codes))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    first = new.copy()
    first[1:] |= owners[1:] != owners[:-1]
    codes, owners, run = codes[first], owners[first], np.cumsum(new[first]) - 1
    return codes, owners, (np.bincount(run) > 1)[run] if len(run) else np.empty(0, bool)


def shared_shingles(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """For each distinct text with words: (key, n, shared).

    ``n`` is the number of its shingles and ``shared`` tells how many of them
    another text has too; it may be too high for a text with copies, never too
    low. Expects (key, text), ``key`` being a hash of the text.

    Shingles that several texts of one packet have are counted at once and
    sent on without their texts, so a very common one takes little room anywhere.
    """
    buckets = bucket_count(docs.sparkSession)
    kinds = {"keys": np.int64, "sizes": np.uint32, "shared": np.uint32, "owner_keys": np.int64, "codes": np.uint64,
             "owners": np.uint32, "common": np.uint64}
    columns = list(kinds)

    def send(keys, codes, owners):
        keys, which = np.unique(np.concatenate(keys), return_inverse=True)
        codes, owners, several = _owners(np.concatenate(codes), which[np.concatenate(owners)])
        sizes, shared = np.bincount(owners, minlength=len(keys)), np.bincount(owners[several], minlength=len(keys))
        told = [keys[sizes > 0], sizes[sizes > 0].astype(np.uint32), shared[sizes > 0].astype(np.uint32)]
        common, codes, owners = np.unique(codes[several]), codes[~several], owners[~several]
        commons, rows = dict(deal(common, buckets)), []
        singles = dict(deal(codes, buckets))
        for bucket in sorted(commons.keys() | singles.keys()):
            run = singles.get(bucket, slice(0, 0))
            used, local = np.unique(owners[run], return_inverse=True)
            row = [*told, keys[used], codes[run], local.astype(np.uint32), common[commons.get(bucket, slice(0, 0))]]
            rows.append((bucket, *map(squeeze, row)))
            told = [t[:0] for t in told]  # told once
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * len(columns))],
                                          ["bucket", *columns])

    def gather(batches):
        held: tuple[list, ...] = ([], [], [])
        count = base = 0
        for batch in batches:
            for rows in blocks(batch, limit=BLOCK_BYTES):
                codes, owners = shingle_sets(rows.column("text"), words)
                for values, part in zip(held, (rows.column("key").to_numpy(), codes, owners + base)):
                    values.append(part)
                count, base = count + len(codes), base + rows.num_rows
                if count >= GATHERED:
                    yield send(*held)
                    held, count, base = ([], [], []), 0, 0
        if count:
            yield send(*held)

    def count_shared(table: pa.Table) -> pa.Table:
        packets = {c: [expand(v.as_py(), t) for v in table.column(c)] for c, t in kinds.items()}
        starts = np.cumsum([0] + [len(k) for k in packets["owner_keys"]])
        owner_keys, which = np.unique(np.concatenate(packets["owner_keys"]), return_inverse=True)
        owners = which[np.concatenate([o + s for o, s in zip(packets["owners"], starts)]).astype(np.int64)]
        common = np.concatenate(packets["common"])
        codes = np.concatenate([*packets["codes"], common])
        nobody = len(owner_keys)  # stands for the texts of a shingle that was common in its packet
        _, owners, several = _owners(codes, np.append(owners, np.full(len(common), nobody)))
        shared = np.bincount(owners[several], minlength=nobody + 1)[:nobody]
        keys, sizes, before = (np.concatenate(packets[c]).astype(np.int64) for c in ("keys", "sizes", "shared"))
        some = shared > 0
        return pa.table({"key": np.append(keys, owner_keys[some]), "n": np.append(sizes, np.zeros(some.sum(), np.int64)),
                         "shared": np.append(before, shared[some])})

    packets = docs.mapInArrow(gather, "bucket int, " + ", ".join(f"{c} binary" for c in columns))
    parts = packets.groupBy("bucket").applyInArrow(count_shared, "key long, n long, shared long")
    return parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("shared").alias("shared"))


def _occurrences(sets: list[np.ndarray], queries: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (query, set) that share enough, found by their inverted lists.

    A query needs ``least`` common shingles with any set. Its shortest lists
    are merged, leaving out up to ``least - 1`` long ones; sets that may
    still reach ``least`` are then looked up in the long lists by binary search.
    """
    sizes = np.array([len(s) for s in sets])
    codes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    names, lists = np.unique(codes, return_inverse=True)
    postings = np.sort(lists * len(sets) + owners)
    starts = np.searchsorted(postings, np.arange(len(names) + 1) * len(sets))
    out = []
    for q, query in enumerate(queries):
        at = np.searchsorted(names, query)
        at = at[(at < len(names)) & (names[np.minimum(at, len(names) - 1)] == query)]
        least = -(-percent * len(query) // 100)
        if len(at) < least or not len(query):
            continue
        at = at[np.argsort(starts[at + 1] - starts[at], kind="stable")]
        long = min(least - 1, int(np.sum(starts[at + 1] - starts[at] > 8)))
        short, long_lists = at[:len(at) - long], at[len(at) - long:]
        merged = np.concatenate([postings[starts[i]:starts[i + 1]] for i in short]) % len(sets)
        count = np.bincount(merged, minlength=len(sets))
        maybe = np.flatnonzero(count >= least - long)
        if long and len(maybe):
            probe = (long_lists[:, None] * len(sets) + maybe).ravel()
            hit = postings[np.minimum(np.searchsorted(postings, probe), len(postings) - 1)] == probe
            count[maybe] += hit.reshape(long, -1).sum(axis=0)
        common = count[maybe]
        linked = maybe[100 * common >= percent * (len(query) + sizes[maybe] - common)]
        out += [(q, int(s)) for s in linked]
    return out


def _forest(pairs: list[tuple[int, int]], keys: np.ndarray) -> list[dict]:
    """Links that keep joined what ``pairs`` join, fewer than there are keys."""
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for a, b in pairs:
        if (x := find(a)) != (y := find(b)):
            root[x] = y
            kept.append({"a": int(keys[a]), "b": int(keys[b])})
    return kept


def _search(rows: DataFrame, within: bool, percent: int) -> DataFrame:
    """Links (a, b) between texts (at, key, codes, other) of one place ``at``.

    Texts where ``other`` is false are compared with those where it is true, and ``within`` also with each other.
    """
    def search(table: pa.Table) -> pa.Table:
        codes = table.column("codes").combine_chunks()
        cuts, values = codes.offsets.to_numpy(), codes.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(cuts, cuts[1:])]
        keys, other = table.column("key").to_numpy(), table.column("other").to_numpy()
        own, others = np.flatnonzero(~other), np.flatnonzero(other)
        found = []
        for side in ([own] if within else []) + ([others] if len(others) else []):
            pairs = _occurrences([sets[i] for i in side], [sets[i] for i in own], percent) if len(own) else []
            found += [(own[q], side[s]) for q, s in pairs]
        return pa.Table.from_pylist(_forest(found, keys), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return rows.groupBy("at").applyInArrow(search, "a long, b long")


def near_copy_links(docs: DataFrame, counts: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between keys of distinct texts that join all that belong together.

    Only texts that share ``percent`` of their shingles with any others can
    have a partner. Shingles are ordered from rare to frequent, so a partner
    must share one of a text's first few (prefix filter). Likely relatives
    are put in chunks of bounded size. A chunk is searched against itself and
    the centres of its family, the texts with the commonest shingles. What
    that joins need not be compared again: chunks meet only for texts that have such a
    shingle in common and are not yet joined.
    """
    likely = saved(counts.where(F.col("shared") * 100 >= F.col("n") * percent).select("key"))
    few = likely.count() <= BROADCAST_KEYS

    def sets(batches):
        for batch in batches:
            for rows in blocks(batch, limit=BLOCK_BYTES):
                codes, owners = shingle_sets(rows.column("text"), words)
                cuts = np.searchsorted(owners, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.ListArray.from_arrays(
                    pa.array(cuts, pa.int32()), pa.array(codes.view(np.int64)))], ["key", "codes"])

    chosen = docs.join(F.broadcast(likely) if few else likely, "key").dropDuplicates(["key"])
    texts = saved(chosen.select("key", "text").mapInArrow(sets, "key long, codes array<long>"))
    each = texts.select("key", F.size("codes").alias("n"), F.explode("codes").alias("code"))
    repeated = each.groupBy("code").agg(F.count("*").alias("texts")).where("texts > 1")
    by_text = Window.partitionBy("key")
    ranked = each.join(repeated, "code").withColumn("shared", F.count("*").over(by_text)).withColumn(
        "common", F.sum("texts").over(by_text) / F.col("n")).withColumn(
        "place", F.row_number().over(by_text.orderBy("texts", "code")))
    prefix = F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1  # shingles of no other text come first
    lists = saved(ranked.where((F.col("place") <= prefix) | (F.col("place") <= RELATIVES)).select(
        "key", "code", "place", "n", "common", (F.col("place") <= prefix).alias("searched")))
    near = lists.where(F.col("place") <= RELATIVES)
    stars = near.join(near.groupBy("code").agg(F.min("key").alias("b")), "code").select(F.col("key").alias("a"), "b")
    family = components(stars).select(F.col("node").alias("key"), F.col("root").alias("family"))
    family = lists.where("place = 1").select("key", "n", "common").join(family, "key", "left").withColumn(
        "family", F.coalesce("family", "key"))
    room = family.groupBy("family").agg(F.count("*").alias("texts"), F.coalesce(F.ceil(
        F.sum(F.when(F.col("n") <= LONG, F.col("n"))) / CHUNK), F.lit(1)).alias("chunks")).where("texts > 1")
    bins = -(-(family.agg(F.sum("n")).first()[0] or 1) // CHUNK)  # small families share chunks
    chunk = F.when(F.col("n") > LONG, F.xxhash64("key", F.lit(1))).when(F.col("chunks") > 1, F.xxhash64(
        "family", F.pmod(F.xxhash64("key"), F.col("chunks")))).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins)))
    place = saved(family.join(room, "family").select("key", "family", "common", "n", chunk.alias("chunk")))

    spread = place.groupBy("family").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high")
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("common"), "key"))
    centres = place.join(spread, "family").withColumn("rank", rank).where(F.col("rank") <= CENTRES).select("key", "family")
    visits = centres.join(place.select("family", "chunk").distinct(), "family").select("key", F.col("chunk").alias("at"), F.lit(True).alias("other"))
    visits = place.select("key", F.col("chunk").alias("at"), F.lit(False).alias("other")).unionByName(visits)
    links = saved(_search(texts.join(visits, "key"), True, percent))

    joined = saved(components(links))
    found = lists.where("searched").select("key", "code").join(
        lists.where("place = 1").select("key").join(place.select("key", "chunk"), "key", "left"), "key").join(
        joined.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "code", F.coalesce("chunk", "key").alias("chunk"), F.coalesce("root", "key").alias("root"))
    spots = saved(found.groupBy("code", "chunk").agg(F.min("root").alias("low"), F.max("root").alias("high")))
    # Of shingles that are in the same chunks, one is enough to bring those together.
    apart = spots.groupBy("code").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.struct(*(F.sum(F.shiftright(
        F.xxhash64(F.lit(i), "chunk", "low", "high"), 20)).alias(f"sum{i}") for i in range(3))).alias("spots")).where("low <> high")
    codes = saved(apart.select("code", "spots"))
    spots = spots.join(codes.groupBy("spots").agg(F.min("code").alias("code")), "code")
    mark = F.pmod(F.xxhash64("spots"), F.lit(MARKS)).cast("int")
    pairs = saved(spots.join(spots.select("spots", F.col("chunk").alias("with"), F.col("low").alias("other_low"), F.col("high").alias(
        "other_high")), "spots").where("chunk < with and (least(low, other_low) <> greatest(high, other_high))").groupBy(
        "chunk", "with").agg(F.collect_set(mark).alias("marks")).withColumn("at", F.xxhash64("chunk", "with")))
    # Only texts that have a shingle of both chunks go to their meeting, each once however many it has.
    still = saved(found.join(codes, "code").groupBy("key", "chunk").agg(F.collect_set(mark).alias("own")))
    meet = F.arrays_overlap("own", "marks")
    visits = still.join(pairs.withColumnRenamed("chunk", "one"), (F.col("chunk") == F.col("one")) & meet).select(
        "key", "at", F.lit(False).alias("other")).unionByName(
        still.join(pairs.drop("chunk"), (F.col("chunk") == F.col("with")) & meet).select("key", "at", F.lit(True).alias("other")))
    return _search(texts.join(visits, "key"), False, percent).unionByName(
        joined.select(F.col("node").alias("a"), F.col("root").alias("b")))


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Groups of near copies: (doc_id, text_key, n_shingles, component_id), one row per input row.

    Two documents are linked when their sets of lower-cased ``words``-word
    shingles share ``percent`` percent of their union; ``component_id`` is the
    smallest id reachable by links. Null and wordless texts have no shingles
    and no links. Equal texts are one node, so groups of copies cost nothing.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"),
                       F.col(text).alias("text"))
    counts = saved(shared_shingles(rows.select("key", "text"), words))
    joined = components(near_copy_links(rows.select("key", "text"), counts, words, percent))
    ids = rows.select("doc_id", "key")
    classes = ids.join(counts.select("key"), "key").groupBy("key").agg(F.min("doc_id").alias("smallest")).join(
        joined.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = classes.groupBy("root").agg(F.min("smallest").alias("component_id"))
    classes = saved(classes.join(smallest, "root").join(counts.select("key", "n"), "key").select("key", "n", "component_id"))
    return ids.join(classes, "key", "left").select(
        "doc_id", F.col("key").alias("text_key"), F.coalesce("n", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Rows that repeat its id and text are that document and stay, as do all documents without words.
    """
    groups = near_copies(docs).where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    drop = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"), "text_key").distinct()
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return docs.join(drop, (docs.doc_id == drop.copy_id) & (key == drop.text_key), "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document: (doc_id, n_shingles, component_id)."""
    return near_copies(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id")
