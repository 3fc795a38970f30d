"""Find secrets in texts.

An Aho-Corasick automaton finds all keywords in one pass over a text.  The
regular expression of a kind is then tried only at its keywords, anchored
there.  Tokens that carry a checksum count only if it is right.  Hexadecimal
strings have no keyword and are found by their length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

BASE62 = digits + ascii_uppercase + ascii_letters[:26]


def _ends_with_crc32(token: str) -> bool:
    """The last six characters are the CRC-32 of those between prefix and checksum, in base 62."""
    body, given = token[token.rindex("_") + 1 : -6], token[-6:]
    number, text = zlib.crc32(body.encode()), ""
    while number:
        number, rest = divmod(number, 62)
        text = BASE62[rest] + text
    return text.rjust(6, "0") == given


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]  # in lower case
    pattern: re.Pattern  # matches at a keyword
    accepts: Callable[[re.Match], bool]


#: Kinds in the order in which spans of equal start are listed; hex stands after access.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
        ),
        lambda m: len(m[1]) >= 12,
    ),
    Kind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind(
        "checked",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: _ends_with_crc32(m[0]),
    ),
)
HEX = re.compile("[0-9a-f]{16,}")  # the same as runs of these characters with at least 16
ORDER = {"assign": 0, "access": 1, "hex": 2, "checked": 3}


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for n, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (n, len(word)))
    found.make_automaton()
    return found


LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret by start, in code points with the end exclusive."""
    low = text.lower()
    if len(low) != len(text):  # some letters have a longer lower case
        low = text.translate(LOWER)
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    done = [0] * len(KINDS)
    # hits come by their end; two keywords of one kind never begin in the order opposite to their ends
    for end, (n, length) in _automaton().iter(low):
        start = end + 1 - length
        if start >= done[n] and (match := KINDS[n].pattern.match(text, start)):
            done[n] = match.end()
            if KINDS[n].accepts(match):
                spans.append((KINDS[n].name, *match.span()))
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and secrets, an array of (kind, start, end) by start.

    `docs` needs doc_id and text.  NULL and empty texts have no secrets, NULL
    ids stay, and repeated rows give a row each.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text.as_py() or "")]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    docs = docs.select("doc_id", "text")
    doc_id = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(find, f"doc_id {doc_id}, secrets array<struct<kind: string, start: long, end: long>>")
