"""All secrets here are made up for the tests."""

from __future__ import annotations

import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm.secrets import BASE62, find_secrets, secret_spans

ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)


def plain_search(text: str) -> list[tuple]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


parts = st.sampled_from(
    ["token", "TOKEN", "secret=", "api_key", "apikey", "passwd", "password", "Pass", "=", ":", " ", '"', "'", "AKIA", "ABCDEF0123456789",
     "deadbeef", "0123456789abcdef", "x", "İ", "é", ".", "\n", "_"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(parts, max_size=25).map("".join))
def test_same_spans_as_a_plain_search(text):
    assert [s for s in secret_spans(text) if s[0] != "checked"] == plain_search(text)


def test_checksum_decides():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    n, tail = zlib.crc32(body.encode()), ""
    while n:
        n, r = divmod(n, 62)
        tail = BASE62[r] + tail
    good = f"ghp_{body}{tail.rjust(6, '0')}"
    assert secret_spans(f"see {good}.") == [("checked", 4, 44)]
    assert secret_spans(f"see {good[:-1]}{'a' if good[-1] != 'a' else 'b'}.") == []


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "token = abcdefghijkl"), (3, "word " * 200_000 + "AKIA" + "B" * 16)]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: [], None: [("assign", 0, 20)], 3: [("access", 1_000_000, 1_000_020)]}
