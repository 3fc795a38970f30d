"""Remove passages that an earlier document already has.

A passage counts from a number of words on.  Windows of that length are too
many to compare, so the search begins with shorter ones and doubles: only where
a window stands in several places can one of twice its length do so.

Before the last level a longer window is stood for by one short window inside
it, the one with the smallest hash.  Equal windows choose equal ones, and
neighbours mostly choose the same, so about one short window in thirteen is
sent.  At the last level every window whose representative came back is sent.

Documents are dealt to batches.  A batch sends each hash once, however often it
holds it, so a passage found everywhere costs one row per batch.  Hashes meet
in buckets, which return those that other batches have as well.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.shingle_sets import word_hashes

#: Characters of text in a batch.
BATCH_CHARS = 8_000_000
#: Windows are not halved below this many words.
SHORTEST = 20
#: Stands for a document without an id, after all others.
NO_ID = (1 << 63) - 1
_SENT = "bucket long, batch long, hashes binary, docs binary"
_SHARED = "batch long, hashes binary"


def window_lengths(words: int) -> list[int]:
    """The lengths of the levels: each at most twice the one before, `words` at last."""
    lengths = [words]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of windows made of two, entry by entry."""
    size = min(len(first), len(second))
    h = first[:size] * np.uint64(0x9FB21C651E98DF25) + second[:size]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` words, given theirs."""
    if len(words) < length:
        return words[:0]
    have, h = 1, words
    while have < length:  # two windows that may overlap
        step = min(have, length - have)
        have, h = have + step, _join(h, h[step:])
    return h


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours."""
    have = 1
    while have < width and len(h):
        step = min(have, width - have)
        have, h = have + step, np.minimum(h[: len(h) - step], h[step:])
    return h


def _among(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which entries are in the sorted array `known`; runs of equal entries are looked up once."""
    if not len(h) or not len(known):
        return np.zeros(len(h), bool)
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    at = np.minimum(np.searchsorted(known, h[starts]), len(known) - 1)
    return np.repeat(known[at] == h[starts], np.diff(starts, append=len(h)))


def _received(found: pd.DataFrame) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in found["hashes"]]]))


def _representatives(words: np.ndarray, short: int, long: int) -> np.ndarray:
    """For every window of `long` words the smallest hash of the windows of `short` words in it."""
    return _least(window_hashes(words, short), long - short + 1) if len(words) >= long else words[:0]


def _send(lengths: list[int], level: int, buckets: int):
    """What a batch sends at a level: its distinct hashes by bucket, at the last level with the first document of each."""

    def hashes(words: np.ndarray, known: np.ndarray) -> np.ndarray:
        length = lengths[level]
        candidate = slice(None)
        if level:
            candidate = _among(_representatives(words, lengths[level - 1], length), known)
        if level == len(lengths) - 1:
            return window_hashes(words, length)[candidate]
        longer = lengths[level + 1]
        chosen = _representatives(words, length, longer)
        if level:  # every window inside has to be a candidate
            chosen = chosen[_least(candidate.astype(np.uint8), longer - length + 1)[: len(chosen)] == 1]
        return chosen

    def send(texts: pd.DataFrame, found: pd.DataFrame | None) -> pd.DataFrame:
        known = _received(found) if level else np.empty(0, np.uint64)
        texts = texts.sort_values("doc_id", kind="stable")
        own = [np.unique(hashes(word_hashes(t, lower=False), known)) if t else known[:0] for t in texts["text"]]
        doc_ids = np.repeat(texts["doc_id"].to_numpy(np.int64), [len(h) for h in own])
        every, first = np.unique(np.concatenate([known[:0], *own]), return_index=True)
        # the smallest of several hashes is no even spread, so buckets go by a new hash
        bucket = ((_join(every, every) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        every, docs, bucket = every[order], doc_ids[first[order]], bucket[order]
        starts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
        batch, last = texts["batch"].iloc[0] if len(texts) else 0, level == len(lengths) - 1
        rows = [
            # ids byte by byte: their high bytes are alike and take no space when compressed
            (int(bucket[a]), batch, every[a:b].tobytes(), docs[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() if last else None)
            for a, b in pairwise([*starts.tolist(), len(every)])
        ]
        return pd.DataFrame(rows, columns=["bucket", "batch", "hashes", "docs"])

    return send if level else lambda texts: send(texts, None)


def _share(sent: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: the hashes that several batches sent; with documents, only to batches with a later one."""
    hashes = [np.frombuffer(h, np.uint64) for h in sent["hashes"]]
    sizes = [len(h) for h in hashes]
    hashes, source = np.concatenate(hashes), np.repeat(np.arange(len(sizes)), sizes)
    if sent["docs"].notna().any():
        docs = [np.frombuffer(d, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for d in sent["docs"]]
        order = np.lexsort((np.concatenate(docs), hashes))
        back = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
    else:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        back = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    back = order[back]
    back = back[np.argsort(source[back], kind="stable")]
    ends = np.searchsorted(source[back], np.arange(len(sizes) + 1))
    rows = [(sent["batch"].iloc[i], hashes[back[a:b]].tobytes()) for i, (a, b) in enumerate(pairwise(ends)) if b > a]
    return pd.DataFrame(rows, columns=["batch", "hashes"])


def _remove(words: int):
    """Take the words of repeated windows out of a batch's texts."""

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        elsewhere = _received(found)
        texts = texts.sort_values("doc_id", kind="stable")
        doc_ids = texts["doc_id"].to_numpy(np.int64)
        windows = [window_hashes(word_hashes(t, lower=False), words) if t else elsewhere[:0] for t in texts["text"]]
        ends = np.cumsum([0, *map(len, windows)])
        every = np.concatenate([elsewhere[:0], *windows])
        doc = np.repeat(doc_ids, np.diff(ends))
        order = np.argsort(every, kind="stable")  # equal windows by document
        starts = np.concatenate([[True], every[order][1:] != every[order][:-1]])[: len(every)]
        first = doc[order][np.flatnonzero(starts)][np.cumsum(starts) - 1]
        again = np.empty(len(every), bool)
        again[order] = doc[order] > first
        again |= _among(every, elsewhere)
        out = []
        for text, a, b in zip(texts["text"], ends[:-1], ends[1:], strict=True):
            pieces = text.encode().split() if text else []
            count = len(pieces)
            if again[a:b].any():
                edges = np.zeros(count + 1, np.int64)
                edges[: b - a] += again[a:b]
                edges[words : words + b - a] -= again[a:b]
                pieces = [pieces[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            out.append((count, count - len(pieces), b" ".join(pieces).decode()))
        n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
        return pd.DataFrame({"doc_id": doc_ids, "n_words": n_words, "n_removed": n_removed, "text": kept})

    return remove


def remove_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, text.

    `docs` needs doc_id (whole number) and text.  Words stand between ASCII
    white space and are compared as they are.  Every run of `words` words that
    also stands in a document with a smaller doc_id is taken out, judged on the
    texts as given; `text` holds the words left, with one space between them.

    NULL text has no words.  Rows with equal doc_ids are as early as each other,
    and a row without a doc_id is later than all with one.  An empty table gives
    no rows.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    batches = -(-(docs.select(F.sum(F.char_length("text"))).first()[0] or 1) // BATCH_CHARS)
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"))
    lengths, found = window_lengths(words), None
    for level in range(len(lengths)):
        send = _send(lengths, level, batches)
        if found is None:
            sent = texts.groupBy("batch").applyInPandas(send, _SENT)
        else:
            sent = texts.groupBy("batch").cogroup(found.groupBy("batch")).applyInPandas(send, _SENT)
        found = sent.groupBy("bucket").applyInPandas(_share, _SHARED)
    kept = texts.groupBy("batch").cogroup(found.groupBy("batch")).applyInPandas(
        _remove(words), "doc_id long, n_words long, n_removed long, text string"
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
