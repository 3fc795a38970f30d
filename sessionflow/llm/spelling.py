"""Group spelling variants: words of a corpus that differ by one character.

Both words of a pair are accepted by the vocabulary's automaton, and a
transducer with one edit leads from one to the other.  Composing the three
gives every pair by walking two paths at once: together up to the edit, and
from there on to the same rest.

The walk starts in many initial states, which share the work.  A pair is
looked for where its edit lies: words of one length meet with those one longer
where they agree in everything outside a stretch, first the front or the back
half.  A start that too many words share is split into stretches half as long,
down to one character, so no task gets a group that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage
from sessionflow.llm.words import lower_ascii

WORD = r"[A-Za-zÀ-ÿ]+"
#: Words that share an initial state before it is split.
MOST_WORDS = 1000
_START = ("size", "low", "high", "before", "after")


def text_words(docs: DataFrame) -> DataFrame:
    """doc_id and word: the runs of Latin letters in every text, with A-Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).select(
        "doc_id", lower_ascii(F.col("word")).alias("word")
    )


class Automata:
    """Minimal acceptors of finite word lists.  Equal states are one state, also between acceptors."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []

    def accept(self, words: list[str]) -> int:
        """The initial state of an acceptor of `words`."""
        arcs, final = [{}], [False]
        for word in words:
            at = 0
            for c in word:
                if c not in arcs[at]:
                    arcs[at][c] = len(arcs)
                    arcs.append({})
                    final.append(False)
                at = arcs[at][c]
            final[at] = True
        state = [0] * len(arcs)
        for at in reversed(range(len(arcs))):  # children have larger numbers
            out = {c: state[to] for c, to in sorted(arcs[at].items())}
            state[at] = self.known.setdefault((final[at], *out.items()), len(self.arcs))
            if state[at] == len(self.arcs):
                self.arcs.append(out)
                self.final.append(final[at])
        return state[0]

    def common(self, p: int, q: int) -> Iterator[str]:
        """The texts that lead from both states to an end."""
        paths = [("", p, q)]
        while paths:
            text, p, q = paths.pop()
            if self.final[p] and self.final[q]:
                yield text
            arcs = self.arcs[q]
            paths += [(text + c, to, arcs[c]) for c, to in self.arcs[p].items() if c in arcs]


def one_edit_pairs(short: list[str], long: list[str], edits: int) -> Iterator[tuple[str, str]]:
    """Pairs that differ by one replaced character within `short`, or one inserted character from `short` to `long`.

    All words of `short` have one length and those of `long` one more.  The
    first difference lies within the first `edits` characters.
    """
    automata = Automata()
    p = automata.accept(short)
    paths = [("", p, automata.accept(long))]
    while paths:
        text, p, q = paths.pop()
        arcs, longer = automata.arcs[p], automata.arcs[q] if q is not None else {}
        for (a, to_a), (b, to_b) in combinations(arcs.items(), 2):
            yield from ((text + a + rest, text + b + rest) for rest in automata.common(to_a, to_b))
        for c, to in longer.items():
            yield from ((text + r, text + c + r) for r in automata.common(p, to) if not r.startswith(c))
        if len(text) + 1 < edits:
            paths += [(text + c, to, longer.get(c)) for c, to in arcs.items()]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair in groups of words that share an initial state."""
    for batch in batches:
        found: list[tuple] = []
        for group in batch.to_pylist():
            low, cut = group["low"], group["size"] - group["high"]
            middle = {w["word"][low : len(w["word"]) - cut]: w for w in group["words"]}
            width = group["high"] - low
            parts = [m for m in middle if len(m) == width], [m for m in middle if len(m) > width]
            # an insertion may also follow the last character
            for a, b in one_edit_pairs(*parts, width + (cut == 0)):
                a, b = middle[a], middle[b]
                found += [(a["word"], b["word"], b["n"]), (b["word"], a["word"], a["n"])]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = pa.string(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "near_n"])


def _stretch(low: Column, high: Column) -> Column:
    """The two halves of a stretch."""
    middle = F.floor((low + high) / 2).cast("int")
    return F.explode(F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high"))))


def _starts(words: DataFrame) -> DataFrame:
    """`words` with the initial state of their stretch: the characters before and after it."""
    return words.withColumns(
        {"before": F.left("word", F.col("low")), "after": F.right("word", F.col("size") - F.col("high"))}
    )


def near_words(vocabulary: DataFrame, stage: Stage) -> DataFrame:
    """word, near, near_n: every two words that one inserted, deleted or replaced character separates, both ways."""
    length = F.char_length("word")
    words = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    halves = words.withColumn("part", _stretch(F.lit(0), F.col("size")))
    words = _starts(halves.select("word", "n", "size", "part.*"))
    done = []
    while True:
        shared = words.groupBy(*_START).agg(F.count(F.lit(1)).alias("sharing"))
        shared = stage.keep(shared.filter((F.col("sharing") > MOST_WORDS) & (F.col("high") - F.col("low") > 1)), "shared")
        if shared.isEmpty():
            break
        done.append(words.join(shared, list(_START), "left_anti"))
        crowded = words.join(shared, list(_START), "left_semi")
        parts = crowded.select("word", "n", "size", _stretch(F.col("low"), F.col("high")).alias("part"))
        words = stage.keep(_starts(parts.select("word", "n", "size", "part.*")), "words")
    for part in done:
        words = words.unionByName(part)
    groups = words.groupBy(*_START).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    is_short = lambda w: F.char_length(w["word"]) == F.col("size")
    groups = groups.filter((F.size("words") > 1) & F.exists("words", is_short))
    return groups.select("size", "low", "high", "words").mapInArrow(_near, "word string, near string, near_n long")


def group_spellings(
    words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    `words` has one row per occurrence of a `word`.  Words of `least_length`
    characters and `least_count` occurrences count; n is their number, and
    n_near that of the words one character away.  The most frequent of these
    (of several the first by code points) is the word's `form` if it occurs
    `times` times as often or more.  `root` is where forms lead in the end, the
    word itself without a form.  NULL words are left out; no words, no rows.
    """
    stage = Stage(words.sparkSession, "spelling")
    counts = words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stage.keep(counts.filter(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary, stage).groupBy(F.col("word").alias("of"))
    near = near.agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    formed = vocabulary.join(near, F.col("word") == F.col("of"), "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    formed = stage.keep(formed, "forms")
    # each round doubles the steps to the root; a form is `times` times as frequent, so there are few
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        ahead = roots.toDF("at", "next")
        roots = roots.join(ahead, F.col("root") == F.col("at"), "left")
        roots = stage.keep(roots.select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        moved = not roots.filter("next is not null").isEmpty()
        roots = roots.drop("next")
    roots = roots.toDF("of", "root")
    return formed.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
