"""Token ids of a corpus in fixed-width, bit-packed files.

Every id takes as few bits as the vocabulary needs.  A file holds blocks of
whole documents and ends with the offsets of its blocks, so a reader can map
the file into memory, go to any block and unpack any stretch of ids with
numpy.

Layout (little-endian):

* block: magic ``TKB1``, then as 32-bit numbers the bits per id, the
  documents and the ids in the block; 64-bit document ids; 32-bit id counts
  per document; the packed ids, lowest bit first; a line feed
* end: 64-bit offsets of the blocks; 32-bit number of blocks, of this file
  in the corpus; magic ``TKE1``; a line feed

Spark's text writer writes the files, one row per block, so they reach any
store that Spark reaches and lost tasks leave no half files.  The line feeds
are the ones it adds.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.session import small_batches

#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_IDS = 1 << 16
#: Characters of text per file.
FILE_CHARS = 16_000_000
#: Words whose ids one worker remembers before it starts anew.
REMEMBERED_WORDS = 700_000
#: Stands for a document without an id.
NO_ID = -(1 << 63)

#: A capital with a character behind it that may be an accent.  Some accents join only the small letter.
_ACCENTED = re.compile(rb"[A-Z][\x80-\xff]")
#: Small letters of ASCII and Latin-1, which no normal form changes, and words of nothing else.
_SMALL = ascii_lowercase + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_BLOCK = "<4sIII"
_END = "<II4s"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below `vocabulary`."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest `bits` bits of each id, one after the other."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack(packed: np.ndarray, bits: int, first: int, count: int) -> np.ndarray:
    """`count` ids from number `first` on, out of the bytes that `pack` made."""
    begin = first * bits
    at = begin % 8 + np.arange(count, dtype=np.int64) * bits
    some = packed[begin // 8 : (begin + count * bits + 7) // 8]
    some = np.concatenate([some, np.zeros(5, np.uint8)]).astype(np.uint64)
    byte = at >> 3
    value = np.zeros(count, np.uint64)
    for k in range(5):
        value |= some[byte + k] << np.uint64(8 * k)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def pack_block(doc_ids: list[int], ids: list[np.ndarray], bits: int) -> bytes:
    counts = np.array([len(x) for x in ids], "<u4")
    every = np.concatenate(ids) if ids else np.empty(0, np.uint32)
    head = struct.pack(_BLOCK, b"TKB1", bits, len(doc_ids), len(every))
    return head + np.array(doc_ids, "<i8").tobytes() + counts.tobytes() + pack(every, bits)


class TokenFile:
    """Random access to one file, given its bytes (also a memory map)."""

    def __init__(self, data):
        self.data = np.frombuffer(data, np.uint8)
        blocks, self.number, magic = struct.unpack(_END, self.data[-struct.calcsize(_END) - 1 : -1].tobytes())
        if magic != b"TKE1":
            raise ValueError("this is no complete token file")
        end = len(self.data) - struct.calcsize(_END) - 1
        self.offsets = self.data[end - 8 * blocks : end].view("<u8")

    def __len__(self) -> int:
        return len(self.offsets)

    def _head(self, block: int) -> tuple[int, int, int, int]:
        at = int(self.offsets[block])
        magic, bits, docs, ids = struct.unpack(_BLOCK, self.data[at : at + struct.calcsize(_BLOCK)].tobytes())
        if magic != b"TKB1":
            raise ValueError(f"block {block} is damaged")
        return at + struct.calcsize(_BLOCK), bits, docs, ids

    def documents(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Document ids and id counts of a block."""
        at, _, docs, _ = self._head(block)
        counts = at + 8 * docs
        return (
            np.frombuffer(self.data[at:counts].tobytes(), "<i8"),
            np.frombuffer(self.data[counts : counts + 4 * docs].tobytes(), "<u4"),
        )

    def ids(self, block: int, first: int = 0, count: int | None = None) -> np.ndarray:
        """Ids of a block, all or `count` from number `first` on."""
        at, bits, docs, ids = self._head(block)
        at += 12 * docs
        count = ids - first if count is None else count
        return unpack(self.data[at : at + (ids * bits + 7) // 8], bits, first, count)


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The array with the values from place `at` on; a full one grows to double its length, so that few are copied."""
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.empty(max(at, len(values)), array.dtype)])
    array[at : at + len(values)] = values
    return array


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    This gives the tokenizer's own ids for tokenizers that drop white space
    and join nothing across it; `by_word=False` encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer_json), by_word
        # A word of one id, of a character that other words rarely hold, tells joined words apart.
        single = [(c, self._whole([c])[0]) for c in "|~^"] if by_word else []
        self.mark, self.mark_id = next(((c, ids[0]) for c, ids in single if len(ids) == 1), (None, None))
        normal = self.tokenizer.normalizer
        self.lowers = normal is not None and normal.normalize_str(ascii_uppercase) == ascii_lowercase
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self._plain_tokenizer() if by_word else None
        self.tail = self._tail_pattern() if by_word else None
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.total = np.empty(0, np.uint32), 0

    def _plain_tokenizer(self):
        """The same model without the steps that leave plain words as they are; None when they change some."""
        from tokenizers import Tokenizer, pre_tokenizers

        plain = Tokenizer(self.tokenizer.model)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        normal, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        same = normal is None or normal.normalize_str(_SMALL) == _SMALL
        same = same and pieces is not None and pieces.pre_tokenize_str(_SMALL) == plain.pre_tokenizer.pre_tokenize_str(_SMALL)
        return plain if same else None

    def _tail_pattern(self) -> re.Pattern | None:
        """Finds punctuation behind a letter where the tokenizer always parts the two."""
        pieces = self.tokenizer.pre_tokenizer
        parted = lambda text: pieces.pre_tokenize_str(text)[0][1] == (0, 1)
        marks = [c for c in punctuation if pieces is not None and parted(f"a{c}") and parted(f"a{c}a")]
        if not marks:
            return None
        letter = rb"(?:(?<=[A-Za-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))"
        return re.compile(b"[" + re.escape("".join(marks)).encode() + b"]" + letter)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Id counts and ids of plain words, each of which is one piece to the tokenizer."""
        runs = self.plain.encode_batch([" ".join(words[i : i + 64]) for i in range(0, len(words), 64)], add_special_tokens=False)
        sizes = [np.bincount(e.word_ids) for e in runs]
        return np.concatenate(sizes), np.concatenate([np.array(e.ids, np.uint32) for e in runs])

    def _marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Id counts and ids of words without the mark, many encoded as one text with the mark between them."""
        between = f" {self.mark} "
        every = np.concatenate(self._whole([between.join(words[i : i + 64]) + between for i in range(0, len(words), 64)]))
        marks = every == self.mark_id
        return np.diff(np.flatnonzero(marks), prepend=-1) - 1, every[~marks]

    def _single(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = self._whole(words)
        return np.array([len(x) for x in each]), np.concatenate(each)

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of new words, given in the order of their numbers."""
        texts = b" ".join(words).decode().split(" ")  # no word holds a space
        plain = _PLAIN.fullmatch if self.plain else lambda word: None
        mark = (self.mark or "").encode()  # without a mark, every word is encoded on its own
        kinds = np.fromiter((0 if plain(w) else 2 if mark in w else 1 for w in words), np.int8, len(words))
        first, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        for kind, encode in enumerate((self._plain, self._marked, self._single)):
            numbers = np.flatnonzero(kinds == kind)
            if len(numbers):
                size[numbers], ids = encode([texts[i] for i in numbers.tolist()])
                first[numbers] = self.total + np.cumsum(size[numbers]) - size[numbers]
                self.ids = _put(self.ids, self.total, ids)
                self.total += len(ids)
        self.first, self.size = (_put(a, len(self.known) - len(words), b) for a, b in ((self.first, first), (self.size, size)))

    def _split(self, text: str) -> list[bytes]:
        """The words between ASCII white space; where that changes no id, in lower case and without what follows the letters, so that fewer differ."""
        raw = text.encode()
        low = raw.lower() if self.lowers else raw
        if any(s in low for s in self.special):
            return raw.split()
        if self.lowers and (b"\xcc" in raw or b"\xcd" in raw):  # the accents that join a letter begin with these
            return [w if _ACCENTED.search(w) else w.lower() for w in raw.split()]
        return (self.tail.sub(rb" \g<0>", low) if self.tail else low).split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return self._whole(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        split = [self._split(t) for t in texts]
        words = list(chain.from_iterable(split))
        n = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new.clear()
        if not words:
            return [np.empty(0, np.uint32) for _ in texts]
        first, size = self.first[n], self.size[n]
        ends = np.cumsum(size)
        every = self.ids[np.repeat(first - (ends - size), size) + np.arange(ends[-1])]
        last = np.cumsum([len(x) for x in split])
        return np.split(every, np.concatenate([[0], ends])[last[:-1]])


@cache
def worker_encoder(tokenizer_json: str, by_word: bool) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known from task to task."""
    return WordEncoder(tokenizer_json, by_word)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, by_word: bool = False
) -> None:
    """Encode `docs` (doc_id, text) and write them to `path` in ascending doc_id order.

    `end_id` follows each document.  NULL text is empty, a NULL doc_id comes
    first, repeated rows are written each, and an empty table writes a file
    without blocks.  `tokenizer_json` is the content of a tokenizer file.
    """
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))
    chars = docs.select(F.sum(F.char_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offsets, at = worker_encoder(shared.value, by_word), [], 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        waiting = 0

        def row(block: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, own in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    ids.append(np.append(own, np.uint32(end_id)))
                    waiting += len(own) + 1
                    if waiting >= BLOCK_IDS:
                        block = pack_block(doc_ids, ids, bits)
                        offsets.append(at)
                        at += len(block) + 1
                        yield row(block)
                        doc_ids, ids, waiting = [], [], 0
        if doc_ids:
            offsets.append(at)
            yield row(pack_block(doc_ids, ids, bits))
        end = struct.pack(_END, len(offsets), TaskContext.get().partitionId(), b"TKE1")
        yield row(np.array(offsets, "<u8").tobytes() + end)

    encoded = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(max(1, -(-chars // FILE_CHARS)), F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .mapInArrow(blocks, "block binary")
        .select(F.col("block").cast("string"))  # the same bytes; the text writer takes no other type
    )
    with small_batches(docs.sparkSession):
        encoded.write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is the
    CRC-32 of its ids as little-endian 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file, before = TokenFile(content.as_buffer()), 0
                for block in range(len(file)):
                    doc_ids, counts = file.documents(block)
                    ends = np.cumsum(counts, dtype=np.int64)
                    ids = file.ids(block).astype("<u4")
                    sums = [zlib.crc32(ids[e - n : e]) for n, e in zip(counts.tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(counts), file.number, np.int64)),
                            pa.array(doc_ids.astype(np.int64), mask=doc_ids == NO_ID),
                            pa.array(before + ends - counts),
                            pa.array(counts.astype(np.int64)),
                            pa.array(sums, pa.int64()),
                        ],
                        ["file", "doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = files.mapInArrow(documents, "file long, doc_id long, start long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = (
        rows.groupBy(F.col("file").alias("in_file"))
        .agg(F.sum("n_tokens").alias("size"))
        .select("in_file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    )
    return rows.join(before, F.col("file") == F.col("in_file")).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
