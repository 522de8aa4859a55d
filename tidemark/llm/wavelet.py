"""Token files: the ids of many documents as one compressed wavelet matrix per file.

A wavelet matrix holds a sequence of numbers as one plane of bits per binary
digit, from the highest down.  Below each plane the sequence is put in a new
order: first the numbers with a zero there, then those with a one.  Counts of
ones up to every block of a plane let it answer what stands at a position, how
often an id occurs before one, and where its n-th occurrence is.

Documents are stored in ascending ``doc_id`` order, over files whose names
sort in the same order.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe import byte_letters
from tidemark.llm.text import PIECE_BYTES, map_pieces, pieces, ragged, whole_texts
from tidemark.sinks.blobs import filesystem_of, put_object, read_blobs
from tidemark.sinks.storage import make_dirs, qualify

#: Bits between two stored counts.
BLOCK = 512
#: Tokens after which a task begins a new file.
FILE_TOKENS = 1 << 21
#: Distinct words, and pieces of words, that a worker remembers.
REMEMBERED = 1 << 19
#: Bytes that a remembered string may take on average.
STRING_BYTES = 64
#: Stands for a missing id in a token file.
NO_ID = -(1 << 63)
#: New words encoded at a time.
TOGETHER = 1 << 13


class WaveletMatrix:
    """A sequence of non-negative numbers below ``2 ** len(planes)``."""

    def __init__(self, length: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, numbers: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(numbers.max(initial=0)).bit_length())
        rest = numbers.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, counts = [], []
        for bit in reversed(range(bits)):
            ones = (rest & (1 << bit)) != 0
            plane = np.zeros((len(rest) // BLOCK + 1) * BLOCK // 8, dtype=np.uint8)
            packed = np.packbits(ones)
            plane[:len(packed)] = packed
            held = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
            planes.append(plane)
            counts.append(np.concatenate([[0], np.cumsum(held)]).astype(np.uint32))
            rest = np.concatenate([np.compress(~ones, rest), np.compress(ones, rest)])
        return cls(len(numbers), planes, counts)

    def ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many bits of a plane are set before each position."""
        block, inside = at // BLOCK, at % BLOCK
        words = self.planes[level].view(">u8").reshape(-1, BLOCK // 64)[np.minimum(block, len(self.counts[level]) - 2)]
        taken = np.clip(inside[:, None] - 64 * np.arange(BLOCK // 64), 0, 64)
        mask = np.where(taken == 0, 0, ~np.uint64(0) << (64 - np.maximum(taken, 1)).astype(np.uint64))
        return self.counts[level][block].astype(np.int64) + np.bitwise_count(words & mask).sum(axis=1, dtype=np.int64)

    def access(self, at) -> np.ndarray:
        """The numbers at the given positions."""
        at = np.asarray(at, dtype=np.int64)
        numbers = np.zeros(len(at), dtype=np.int64)
        for level, plane in enumerate(self.planes):
            bit = plane[at // 8] >> (7 - at % 8).astype(np.uint8) & 1
            before = self.ones_before(level, at)
            numbers = numbers << 1 | bit
            at = np.where(bit == 1, self.zeros[level] + before, at - before)
        return numbers

    def _range(self, number: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a number before ``end`` stand below the last plane."""
        if number >> len(self.planes):
            return 0, 0
        span = np.array([0, end])
        for level in range(len(self.planes)):
            before = self.ones_before(level, span)
            one = number >> (len(self.planes) - 1 - level) & 1
            span = self.zeros[level] + before if one else span - before
        return int(span[0]), int(span[1])

    def count(self, number: int, end: int | None = None) -> int:
        """How often a number occurs before a position, or at all."""
        start, stop = self._range(number, self.length if end is None else end)
        return stop - start

    def select(self, number: int, nth: int) -> int:
        """The position of the ``nth`` occurrence of a number, counted from zero."""
        start, stop = self._range(number, self.length)
        if not 0 <= nth < stop - start:
            raise IndexError(f"{number} occurs {stop - start} times")
        at = start + nth
        for level in reversed(range(len(self.planes))):
            one = number >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            counts = self.counts[level].astype(np.int64)
            counts = counts if one else np.arange(len(counts)) * BLOCK - counts
            block = int(np.searchsorted(counts, wanted, side="right")) - 1
            bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8])
            at = block * BLOCK + int(np.flatnonzero(bits == one)[wanted - counts[block]])
        return at

    def numbers(self) -> np.ndarray:
        """The whole sequence, restored from the last plane up."""
        rest = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            rest[self.zeros[level]:] |= rest.dtype.type(1 << (len(self.planes) - 1 - level))
            above = np.empty_like(rest)
            above[np.flatnonzero(~ones)] = rest[:self.zeros[level]]
            above[np.flatnonzero(ones)] = rest[self.zeros[level]:]
            rest = above
        return rest


def to_file(doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """A token file: each document's id and number of tokens, and the matrix of all tokens in a row."""
    matrix = WaveletMatrix.build(tokens)
    parts = {"doc_ids": doc_ids, "lengths": lengths, "planes": np.array(matrix.planes), "counts": np.array(matrix.counts)}
    file = io.BytesIO()
    np.savez(file, **parts)
    return zstandard.compress(file.getvalue(), 1)


def from_file(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The document ids, their numbers of tokens, and the matrix of a token file."""
    with np.load(io.BytesIO(zstandard.decompress(content))) as parts:
        lengths = parts["lengths"]
        return parts["doc_ids"], lengths, WaveletMatrix(int(lengths.sum()), list(parts["planes"]), list(parts["counts"]))


#: Words whose pieces are encoded on their own: ASCII without ``'`` and ``<``, and the letters of Latin-1.
SIMPLE = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
#: Their pieces once in lower case: runs of letters, single digits, and runs of signs.
PIECES = "([a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"
#: The characters that stand for the bytes of other letters in the vocabulary.
LETTERS = byte_letters()
#: Words that show whether a tokenizer cuts and encodes words in this way.
PROBES = ["Word", "WORD,", "Straße-12", "a_b!?", "ÉTÉ...", "x1y22", "(The)", "über", "--", "7"]

#: The ids of some strings in a row, and how many each has.
Encoded = tuple[np.ndarray, np.ndarray]


def joined(found: Iterable[list[int]]) -> Encoded:
    found = list(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, lengths.sum()), lengths


class Remembered:
    """Strings with their token ids, which ``encode`` finds when a string is new."""

    def __init__(self, encode: Callable[[pa.Array], Encoded]):
        self.encode, self.strings = encode, pa.array([], pa.large_string())
        self.ids, self.lengths, self.uses = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def forget(self) -> None:
        """Keep only the quarter of the strings that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:len(self.uses) // 4])
        begin, lengths = np.cumsum(self.lengths) - self.lengths, self.lengths[kept]
        self.ids, self.lengths, self.uses = self.ids[ragged(begin[kept], lengths)], lengths, np.zeros(len(kept), dtype=np.int64)
        self.strings = self.strings.take(pa.array(kept))

    def __call__(self, lists: pa.Array) -> Encoded:
        """The ids of all strings in a row, and how many each list of strings has."""
        if max(len(self.strings), self.strings.nbytes // STRING_BYTES) > REMEMBERED:
            self.forget()
        coded = lists.flatten().dictionary_encode()
        strings = coded.dictionary.cast(pa.large_string())
        numbers = pc.index_in(strings, self.strings).fill_null(-1).to_numpy().astype(np.int64)
        new = numbers < 0
        numbers[new] = len(self.strings) + np.arange(new.sum())
        unknown = strings.filter(pa.array(new))
        ids, lengths = self.encode(unknown)
        self.strings = pa.concat_arrays([self.strings, unknown])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(lengths), dtype=np.int64)])
        self.uses[numbers] += 1
        used = numbers[coded.indices.to_numpy()]
        lengths = self.lengths[used]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return self.ids[ragged((np.cumsum(self.lengths) - self.lengths)[used], lengths)], np.diff(totals[ends])


class WordEncoder:
    """Token ids of texts by a tokenizer that treats words between white space on their own.

    Each word is encoded once, and so is each piece of the words.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.pieces = Remembered(self.by_word), Remembered(self.by_piece)
        ids, lengths = self.by_pieces(pa.array(PROBES))
        whole, wanted = self.by_library(PROBES)
        self.simple = np.array_equal(lengths, wanted) and np.array_equal(ids, whole)

    def by_library(self, words: list[str]) -> Encoded:
        batches = (words[at:at + TOGETHER] for at in range(0, len(words), TOGETHER))
        return joined(word.ids for batch in batches for word in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))

    def by_piece(self, pieces: pa.Array) -> Encoded:
        """The ids of pieces of simple words."""
        texts = (piece if piece.isascii() else "".join(LETTERS[b] for b in piece.encode()) for piece in pieces.to_pylist())
        return joined([token.id for token in self.tokenizer.model.tokenize(text)] for text in texts)

    def by_pieces(self, words: pa.Array) -> Encoded:
        """The ids of simple words."""
        return self.pieces(pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(words), PIECES, r"\1 ")))

    def by_word(self, words: pa.Array) -> Encoded:
        """The ids of any words."""
        if not self.simple:
            return self.by_library(words.to_pylist())
        simple = pc.match_substring_regex(words, SIMPLE)
        ids, lengths = map(np.concatenate, zip(self.by_pieces(words.filter(simple)), self.by_library(words.filter(pc.invert(simple)).to_pylist())))
        # Simple words come first here; each word's ids go back to its place.
        place = np.argsort(np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable"))
        return ids[ragged((np.cumsum(lengths) - lengths)[place], lengths[place])], lengths[place]

    def __call__(self, texts: pa.Array) -> Encoded:
        """The ids of all texts in a row, and how many each text has."""
        return self.words(pc.ascii_split_whitespace(texts))


@cache
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of a Python worker: it stays from task to task with the words it knows."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer_path: str, root: str, folder: str, end_id: int = 1,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text, close it with ``end_id`` and write token files under ``root``/``folder``.

    Returns a row per file with its ``name`` and number of ``tokens``; the files
    are written when it is computed.  A task begins a new file after
    ``file_tokens`` tokens, and no document is cut.  Missing texts are empty;
    rows that repeat a ``doc_id`` follow each other, and those without one come first.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    target = f"{qualify(spark, root).rstrip('/')}/{folder}"
    make_dirs(spark, target)

    def run(batches):
        encoder, parts, held, files = word_encoder(tokenizer.value), [], 0, 0
        store, path = filesystem_of(target)

        def write():
            name = f"{TaskContext.get().partitionId():08d}-{files:08d}.tokens"
            put_object(store, path, name, to_file(*map(np.concatenate, zip(*parts))))
            return pa.RecordBatch.from_pydict({"name": [name], "tokens": [held]})

        for piece in pieces(batches, limit=min(PIECE_BYTES, file_tokens)):
            found, counts = encoder(piece.column("text"))
            parts.append((piece.column("doc_id").fill_null(NO_ID).to_numpy(), counts + 1, np.insert(found, np.cumsum(counts), end_id)))
            held += len(parts[-1][2])
            if held >= file_tokens:
                yield write()
                parts, held, files = [], 0, files + 1
        if held:
            yield write()

    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "name string, tokens long")


def map_documents(spark: SparkSession, root: str, folder: str, work: Callable, kind: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens before it in its file), file ``name``, and what ``work`` makes of each document's tokens.

    ``work`` gets the tokens of a file and the end of each document in them,
    and returns columns of the types in ``kind``.
    """

    def read(piece):
        (name,), (content,) = piece.column("blob_name").to_pylist(), piece.column("content").to_pylist()
        doc_ids, lengths, matrix = from_file(content)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return {"doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "start": ends[:-1], "name": [name] * len(doc_ids)} | work(matrix.numbers(), ends)

    return map_pieces(read_blobs(spark, root, folder).select("blob_name", "content"), read,
                      f"doc_id long, start long, name string, {kind}", "content", limit=1)


def read_token_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every document of the token files with its ``ids``."""

    def ids(tokens, ends):
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))}

    return map_documents(spark, root, folder, ids, "ids array<int>")


def checksums(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every document of the token files with its number of tokens and the CRC-32 of those as little-endian 32-bit integers."""

    def sums(tokens, ends):
        tokens = tokens.astype("<u4")
        return {"n_tokens": np.diff(ends), "ids_crc32": [zlib.crc32(tokens[a:b]) for a, b in zip(ends, ends[1:])]}

    return map_documents(spark, root, folder, sums, "n_tokens long, ids_crc32 long")


def corpus_starts(files: DataFrame) -> DataFrame:
    """Per token file the number of tokens in all files before it; there is one row for millions of tokens."""
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
