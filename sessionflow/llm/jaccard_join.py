"""Group documents whose sets of word n-grams overlap enough.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold.  The result is the groups that links form over any number of
steps, not the links: of these the search only finds enough to join each group.
The groups are exact, whatever their size.

1. Each task hashes its texts and sends the shingles, packed in arrays, to
   buckets.  A bucket finds the shingles that stand in two or more documents
   and sends them back to the documents they came from.
2. A document can only link when enough of its shingles came back.  Of those
   it keeps the rarest few: two linked documents must share one of them, so
   the components over shared rare shingles are blocks that no link leaves.
3. Within a block, documents with equal min-hashes are compared first, which
   joins most groups.  A T-occurrence search then finds the links between
   groups that are left: a document's short inverted lists are merged into
   counts.  Only documents that the long lists can still lift to the required
   overlap are looked up in these, by binary search (DivideSkip).  A large
   group of near copies is so gathered without comparing all of its pairs.

Equal sets are searched once.  A block too large for one task is cut into
parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.components import connected_components
from sessionflow.llm.shingle_sets import shingle_set
from sessionflow.llm.staging import Stage
from sessionflow.session import small_batches

#: Shingles are searched for partners in buckets of so many characters of text.
BUCKET_CHARS = 16_000_000
#: Texts whose shingles travel together: characters, and documents (their numbers take 16 bits).
BATCH_CHARS, BATCH_DOCS = 16_000_000, 1 << 16
#: Shingles that one search task holds of each of the two parts it compares.
PART_SHINGLES = 2_000_000
#: Weight of a list's length when the search decides how many lists are long.
LONG_LIST = 0.01
#: Documents looked up at once in the long lists.
PROBED = 64
#: A lookup takes as long as merging so many entries of a list.
PROBE_COST = 20
#: Rounds of comparing documents with equal min-hashes, before each look at what is left to search.
MIN_HASHES = 4
NO_ID = -(1 << 63)


def _needed(size, percent: int):
    """Least overlap that a document of `size` shingles has with any partner."""
    return -(-size * percent // 100)


def _send_shingles(words: int, buckets: int):
    """Per batch of texts: its packed shingles for each bucket, and a row about its documents."""

    def pack(number: int, doc_ids: list, sets: list) -> pa.RecordBatch:
        """Empties `sets`."""
        batch = (TaskContext.get().partitionId() << 32) + number
        first: dict[bytes, int] = {}
        named = [i for i, d in enumerate(doc_ids) if d != NO_ID]
        same = np.arange(len(sets))
        same[named] = [first.setdefault(hashlib.blake2b(sets[i], digest_size=16).digest(), i) for i in named]
        own = [i for i in named if same[i] == i]
        about = np.array([doc_ids, [len(s) for s in sets], same], np.int64).tobytes()
        hashes = np.concatenate([np.empty(0, np.uint64), *[sets[i] for i in own]])
        docs = np.repeat(np.array(own, np.uint16), [len(sets[i]) for i in own])
        sets.clear()  # from here on, each large array goes as soon as the next one is made
        bucket = hashes >> np.uint64(32)
        bucket *= np.uint64(buckets)
        bucket >>= np.uint64(32)
        bucket = bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        hashes = hashes.astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        del bucket
        keys, docs = hashes[order], docs[order]
        del hashes, order
        rows = [(batch % buckets, None, None, about)]
        for b in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
            part = slice(ends[b - 1] if b else 0, ends[b])
            rows.append((b, keys[part].tobytes(), docs[part].tobytes(), None))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3), strict=True)]
        return pa.RecordBatch.from_arrays(
            [columns[0], pa.array([batch] * len(rows), pa.int64()), *columns[1:]],
            ["bucket", "batch", "keys", "docs", "about"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chars, doc_ids, sets = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py()
                doc_ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
                sets.append(shingle_set(text, words))
                chars += len(text or "")
                if chars >= BATCH_CHARS or len(sets) == BATCH_DOCS:
                    yield pack(number, doc_ids, sets)
                    number, chars, doc_ids, sets = number + 1, 0, [], []
        if sets:
            yield pack(number, doc_ids, sets)

    return send


def _return_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: the shingles that several documents hold, with their number, by batch of origin."""
    about = rows[rows["about"].notna()]
    rows = rows[rows["keys"].notna()]
    back = [(b, None, None, None, a) for b, a in zip(about["batch"], about["about"], strict=True)]
    if len(rows):
        keys = [np.frombuffer(k, np.uint32) for k in rows["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        placed = (np.concatenate(keys).astype(np.uint64) << np.uint64(32)) + np.arange(ends[-1], dtype=np.uint64)
        placed.sort()
        key = placed >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        holders = np.repeat(*[np.diff(starts, append=len(key))] * 2)
        shared = holders > 1
        place = (placed[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(place)
        place = place[order]
        key = (key[shared] + (np.uint64(rows["bucket"].iloc[0]) << np.uint64(32)))[order]
        holders = holders[shared][order].astype(np.uint32)
        docs = np.concatenate([np.frombuffer(d, np.uint16) for d in rows["docs"]])[place]
        cuts = np.searchsorted(place, ends)
        for batch, a, b in zip(rows["batch"], [0, *cuts[:-1]], cuts, strict=True):
            if b > a:
                back.append((batch, key[a:b].tobytes(), holders[a:b].tobytes(), docs[a:b].tobytes(), None))
    return pd.DataFrame(back, columns=["batch", "keys", "holders", "docs", "about"])


def _candidates(percent: int):
    """Per batch of texts: its documents, with the shared shingles of those that can link."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        doc_ids, sizes, same = np.frombuffer(rows["about"].dropna().iloc[0], np.int64).reshape(3, -1)
        rows = rows[rows["keys"].notna()]
        join = lambda name, kind: np.concatenate([np.empty(0, kind), *[np.frombuffer(x, kind) for x in rows[name]]])
        keys, holders, docs = join("keys", np.uint64), join("holders", np.uint32), join("docs", np.uint16)
        enough = np.bincount(docs, minlength=len(sizes)) >= np.maximum(1, _needed(sizes, percent))
        keep = enough[docs]
        keys, holders, docs = keys[keep], holders[keep], docs[keep]
        order = np.lexsort((keys, holders, docs))
        keys, docs = keys[order], docs[order]
        out = {"keys": [None] * len(sizes), "rare": [None] * len(sizes)}
        starts = np.searchsorted(docs, np.arange(len(sizes) + 1))
        for i in np.flatnonzero(enough).tolist():
            own = keys[starts[i] : starts[i + 1]]
            out["keys"][i] = own.tobytes()
            out["rare"][i] = own[: len(own) - int(_needed(sizes[i], percent)) + 1].view(np.int64)
        return pd.DataFrame({"doc_id": doc_ids, "n_shingles": sizes, "same_as": doc_ids[same], **out})

    return gather


def _union(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after every a[i] has joined b[i]; a group is named by one of its documents."""
    parent = np.arange(len(group)).tolist()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(group[a].tolist(), group[b].tolist(), strict=True):
        parent[root(x)] = root(y)
    return np.array([root(x) for x in range(len(group))])[group]


def _have_partner(sizes: np.ndarray, common: np.ndarray, blocks: np.ndarray, percent: int) -> np.ndarray:
    """Which documents may link, when each shares at most `common` shingles with any other of its block.

    A link needs size + other size <= common * (100 + percent) / percent, for the `common` of either side.
    """
    reach = np.maximum(common * (100 + percent) // percent - sizes, 0)
    offset = np.unique(blocks, return_inverse=True)[1] * np.int64(max(sizes.max(), reach.max()) + 1)
    order = np.argsort(offset + sizes)
    furthest = np.maximum.accumulate((offset + reach)[order])
    last = np.searchsorted((offset + sizes)[order], offset + reach, side="right") - 1
    return (last >= 0) & (furthest[last] >= offset + sizes) & (common > 0)


def find_links(
    doc_ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join all linked documents into their groups.

    `sets` need only hold the shingles that other documents may share; no
    link leaves a block.  Most links are found by comparing documents with
    equal min-hashes.  What they leave open is searched in full, but only for
    links between different groups: shingles within one group do not count,
    and a large group is looked up, it does not search.
    """
    blocks = np.zeros(len(sets), np.int64) if blocks is None else blocks
    lengths = np.array([len(s) for s in sets])
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    docs = np.repeat(np.arange(len(sets)), lengths)
    group, links = np.arange(len(sets)), []
    random = np.random.default_rng(1)
    before = len(sets) + 1
    while len(docs):
        # shingles of two groups or more, and documents that can link over these alone
        order = np.argsort(shingle, kind="stable")
        starts = np.flatnonzero(np.diff(shingle[order], prepend=-1))
        held = group[docs][order]
        apart = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
        wide = np.zeros(len(distinct), bool)
        wide[shingle[order][starts[apart]]] = True
        common = np.bincount(docs[wide[shingle]], minlength=len(sets))
        able = _have_partner(sizes, common, blocks, percent) & (common >= _needed(sizes, percent))
        keep = wide[shingle] & able[docs]
        docs, shingle = docs[keep], shingle[keep]
        left = np.unique(docs)
        if len(left) > 0.98 * before or not len(left):
            break
        before = len(left)
        index = np.sort(shingle * len(sets) + docs)
        starts = np.flatnonzero(np.diff(docs, prepend=-1))
        for _ in range(MIN_HASHES):
            lowest = np.minimum.reduceat(random.permutation(len(distinct))[shingle], starts)
            # of equal ones, the document with the least text of its own leads
            order = np.lexsort((common[left] - sizes[left], lowest))
            ends = np.flatnonzero(np.diff(lowest[order], append=-1))
            leader = np.empty(len(sets), np.int64)
            leader[left[order]] = left[order][np.repeat(ends, np.diff(ends, prepend=-1))]
            ask = group[docs] != group[leader[docs]]
            wanted = shingle[ask] * len(sets) + leader[docs[ask]]
            met = index[np.minimum(np.searchsorted(index, wanted), len(index) - 1)] == wanted
            shared = np.bincount(docs[ask][met], minlength=len(sets))[left]
            a, b = left, leader[left]
            linked = (shared > 0) & ((100 + percent) * shared >= percent * (sizes[a] + sizes[b]))
            links += zip(doc_ids[a[linked]].tolist(), doc_ids[b[linked]].tolist(), strict=True)
            group = _union(group, a[linked], b[linked])
    if len(docs):
        links += _search_groups(doc_ids, sizes, docs, shingle, group, percent)
    return links


def _search_groups(doc_ids, sizes, docs, shingle, group, percent: int) -> list[tuple[int, int]]:
    """Links between groups, by T-occurrence search of each document among those of larger groups.

    `docs` and `shingle` are the documents' shingles, in pairs.
    """
    left, docs = np.unique(docs, return_inverse=True)
    group, members = np.unique(group[left], return_inverse=True, return_counts=True)[1:]
    order = np.lexsort((group, -members[group]))
    docs = np.argsort(order)[docs]
    doc_ids, sizes, group = doc_ids[left][order], sizes[left][order], group[order]
    n = len(left)
    # the first document of its group, for each: its partners stand before that
    begin = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, np.arange(n), 0))
    by_doc = np.argsort(docs, kind="stable")
    docs, shingle = docs[by_doc], shingle[by_doc]
    index = np.sort(shingle * n + docs)  # the inverted lists end to end, each by document
    listed = index % n
    firsts = np.searchsorted(index, shingle * n)
    lengths = np.searchsorted(index, shingle * n + begin[docs]) - firsts
    ends = np.cumsum(np.bincount(docs, minlength=n))
    links = []
    for x in np.flatnonzero(begin).tolist():
        own = slice(ends[x - 1], ends[x])
        first, length = firsts[own], lengths[own]
        needed = int(_needed(int(sizes[x]), percent))
        if np.count_nonzero(length) < needed:
            continue
        longest = int(length.max())
        long = min(needed - 1, int(needed / (LONG_LIST * math.log2(longest + 1) + 1))) if longest > 8 else 0
        by_length = np.argsort(length)
        short, probed = by_length[: len(length) - long], by_length[len(length) - long :]
        first, length = first[short], length[short]
        upto = np.cumsum(length)
        counts = np.bincount(listed[np.repeat(first - (upto - length), length) + np.arange(upto[-1])])
        found = np.flatnonzero(counts >= max(1, needed - long))
        found = found[(100 * sizes[found] >= percent * sizes[x]) & (percent * sizes[found] <= 100 * sizes[x])]
        found = found[np.argsort(-counts[found], kind="stable")]
        length = lengths[own][probed]
        if len(found) * PROBE_COST > longest:  # so many lookups take longer than to merge these lists too
            upto = np.cumsum(length)
            merged = listed[np.repeat(firsts[own][probed] - (upto - length), length) + np.arange(upto[-1] if long else 0)]
            counts = counts + np.bincount(merged, minlength=len(counts))[: len(counts)]
            probed = probed[:0]
        lists = shingle[own][probed] * n
        while len(found := found[group[found] != group[x]]):
            some, found = found[:PROBED], found[PROBED:]
            wanted = lists + some[:, None]
            met = index[np.minimum(np.searchsorted(index, wanted), len(index) - 1)] == wanted
            shared = counts[some] + np.count_nonzero(met, axis=1)
            for y in some[(100 + percent) * shared >= percent * (sizes[x] + sizes[some])].tolist():
                if group[y] != group[x]:
                    links.append((int(doc_ids[x]), int(doc_ids[y])))
                    group[group == group[x]] = group[y]
    return links


def _search(percent: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        columns = [rows[c].to_numpy() for c in ("doc_id", "n_shingles", "block")]
        links = find_links(*columns[:2], sets, percent, columns[2])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return search


def link_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    `docs` needs doc_id (whole number) and text, and must come from a table,
    so that a task that is run again sees the same rows.  Documents link at
    `percent` hundredths of similarity; component_id is the smallest doc_id
    reachable over links, the own one without any.

    Words stand between ASCII white space, with A-Z in lower case.  A text of
    fewer than `words` words is one shingle.  NULL and blank texts have none
    and link with nothing.  Rows that repeat a doc_id are one document; a row
    without a doc_id has component_id NULL.  An empty table gives no rows.
    """
    stage = Stage(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = -(-(docs.select(F.sum(F.char_length("text"))).first()[0] or 1) // BUCKET_CHARS)
    packed = "batch long, keys binary, {}docs binary, about binary"
    sent = docs.mapInArrow(_send_shingles(words, buckets), "bucket long, " + packed.format(""))
    back = sent.groupBy("bucket").applyInPandas(_return_shared, packed.format("holders binary, "))
    sets = back.groupBy("batch").applyInPandas(
        _candidates(percent), "doc_id long, n_shingles long, same_as long, keys binary, rare array<long>"
    )
    with small_batches(docs.sparkSession):
        sets = stage.keep(sets, "sets")

    # documents whose whole set came back may have copies in other batches: one of them is searched
    named = sets.filter(F.col("keys").isNotNull() & (F.col("doc_id") != NO_ID))
    whole = F.length("keys") == F.col("n_shingles") * 8
    named = named.withColumn("set", F.when(whole, F.sha2("keys", 256)).otherwise(F.col("doc_id").cast("string")))
    firsts = named.groupBy(F.col("set").alias("of_set")).agg(F.min("doc_id").alias("first"))
    copies = named.select("set", "doc_id").join(firsts, F.col("set") == F.col("of_set")).select("doc_id", "first")
    own = named.join(firsts, (F.col("set") == F.col("of_set")) & (F.col("doc_id") == F.col("first")))

    rare = own.select("doc_id", F.explode("rare").alias("key"))
    holders = rare.groupBy(F.col("key").alias("of_key")).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    near = rare.join(holders.filter("least < most"), F.col("key") == F.col("of_key")).select("doc_id", "least")
    blocks = stage.keep(connected_components(near, stage), "blocks")

    members = blocks.join(own, F.col("node") == F.col("doc_id")).select("component", "doc_id", "n_shingles", "keys")
    volume = members.groupBy(F.col("component").alias("block")).agg(F.sum(F.length("keys") / 8).alias("volume"))
    volume = volume.withColumn("parts", F.ceil(F.col("volume") / PART_SHINGLES))
    volume = stage.keep(volume, "volumes")
    tasks = int((volume.agg(F.sum("volume")).first()[0] or 0) / (PART_SHINGLES / 8)) + 1
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    placed = members.join(volume, F.col("component") == F.col("block")).withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = placed.withColumn("other", other).select(
        # small blocks share tasks, a large one has a task for every two of its parts
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks))).otherwise(F.col("block")).alias("task"),
        (F.col("parts") > 1).alias("large"),
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "block",
        "doc_id",
        "n_shingles",
        "keys",
    )
    links = placed.groupBy("task", "large", "low", "high").applyInPandas(_search(percent), "a long, b long")

    known = sets.filter((F.col("doc_id") != NO_ID) & (F.col("same_as") != NO_ID) & (F.col("n_shingles") > 0))
    every = links.unionAll(copies).unionAll(known.select("doc_id", "same_as"))
    groups = connected_components(every, stage)
    return sets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(F.coalesce("component", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of documents that link over any number of steps: the one with the smallest doc_id.

    Rows that repeat a doc_id or have none count as documents of their own.
    """
    rows, ids = docs.select(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        groups = link_documents(docs, words, percent)
        gone = groups.filter("component_id <> doc_id").select("doc_id").alias("copy")
        return docs.alias("kept").join(gone, F.col("kept.doc_id") == F.col("copy.doc_id"), "left_anti")
    # a number for each row, written down so that it stays the same
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = Stage(docs.sparkSession, "one-per-group").keep(numbered, "numbered")
    groups = link_documents(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words, percent)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    known = numbered.select("row", order.alias("order")).join(groups, F.col("row") == F.col("doc_id"))
    kept = known.groupBy("component_id").agg(F.min("order")["row"].alias("kept"))
    return numbered.join(kept, F.col("row") == F.col("kept"), "left_semi").select("doc.*")
