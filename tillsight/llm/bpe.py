"""Byte-pair encoding and decoding of whole texts, fragment by fragment.

A pair of bytes that occurs inside no vocabulary token can never be merged, so
a text may be cut between them and each fragment encoded on its own. Most
fragments are short and repeat often: each distinct fragment of a block is
encoded once and its ids are copied to every place where it stands. Cuts are
made only where the tokenizer's own text splitting is unaffected as well:
before white space, between a letter and a mark, and inside runs of ASCII
letters or digits.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import prepare
from .blocks import SPACE, TextBlock, split_batch

ENCODE_BYTES = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary; added tokens stand for their own text."""
    spec, alphabet = json.loads(tokenizer_json), byte_alphabet()
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()
              if all(c in alphabet for c in t)}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _class(*codes: range, but: str = "") -> np.ndarray:
    members = np.zeros(256, dtype=bool)
    members[[c for r in codes for c in r if chr(c) not in but]] = True
    return members


LETTER = _class(range(65, 91), range(97, 123))
DIGIT = _class(range(48, 58))
# An apostrophe may open a contraction, and a bar may end a special token's name.
MARK = _class(range(33, 48), range(58, 65), range(91, 97), range(123, 127), but="'|")


def word_ends() -> np.ndarray:
    """Cuts at the ends of words only, for vocabularies that drop white space and mark word ends."""
    return ~SPACE[:, None] & SPACE[None, :] | LETTER[:, None] & MARK[None, :]


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table of the byte pairs that mark certain cuts."""
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in tokens])
    inside = np.ones(len(joined), dtype=bool)
    inside[ends[ends > 0] - 1] = False
    at = np.flatnonzero(inside)
    seen = np.zeros((256, 256), dtype=bool)
    seen[joined[at], joined[at + 1]] = True
    return ~seen & (word_ends() | LETTER[:, None] & LETTER[None, :] | DIGIT[:, None] & DIGIT[None, :])


_AS_CHARACTERS = str.maketrans({chr(b): c for c, b in byte_alphabet().items()})


def _in_alphabet(word: str) -> str:
    return word.encode().decode("latin-1").translate(_AS_CHARACTERS)


def spaced_word(fragment: str) -> str | None:
    """A Latin word with at most one space before it, as the byte-level model reads it; None for other fragments."""
    word = fragment[1:] if fragment[0] == " " else fragment
    return _in_alphabet(fragment) if word.isalpha() and max(word) < "\u0250" else None


def lowered_word(fragment: str) -> str | None:
    """A Latin word in lower case without the white space around it; None for other fragments."""
    word = fragment.strip(" \t\n\v\f\r").lower()
    return _in_alphabet(word) if word.isalpha() and max(word) < "\u0250" else None


def copy_ranges(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[start:start + size]`` of all ranges, one after another."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]


class FragmentEncoder:
    """Encodes blocks of texts with a tokenizer, each distinct fragment once.

    ``plain`` gives the form in which the model itself takes a fragment that is
    one plain word. Other fragments pass through the whole tokenizer. Ids of up
    to ``remembered`` fragments are kept for later blocks.
    """

    def __init__(self, tokenizer_json: str, cuts: np.ndarray, plain: Callable[[str], str | None],
                 remembered: int = 50_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts, self.plain, self.remembered = cuts.reshape(-1), plain, remembered
        self.known: dict[str, bytes] = {}

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        """The ids of each fragment as 32-bit integers."""
        found = [self.known.get(f) for f in fragments]
        tokenize, rest = self.tokenizer.model.tokenize, []
        for i, ids in enumerate(found):
            if ids is None:
                word = self.plain(fragments[i])
                if word is None:
                    rest.append(i)
                else:
                    found[i] = array("i", [t.id for t in tokenize(word)]).tobytes()
        whole = self.tokenizer.encode_batch_fast([fragments[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, whole):
            found[i] = array("i", encoding.ids).tobytes()
        if len(self.known) < self.remembered:
            self.known.update(zip(fragments, found))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and the number of ids of each text."""
        block = TextBlock(texts)
        data = block.data
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[block.offsets] = True
        if len(data):
            cut[1:-1] |= self.cuts[data[:-1].astype(np.uint16) * 256 + data[1:]]
        bounds = np.flatnonzero(cut)
        if len(bounds) < 2:
            return np.zeros(0, dtype=np.int32), np.zeros(len(block), dtype=np.int64)
        fragments = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                          [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        coded = fragments.dictionary_encode()
        encoded = self._encode_fragments(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), dtype=np.int32)
        which = coded.indices.to_numpy()
        each = sizes[which]
        ids = copy_ranges(flat, (np.cumsum(sizes) - sizes)[which], each)
        before = np.concatenate([[0], np.cumsum(each)])
        return ids, np.diff(before[np.searchsorted(bounds, block.offsets)])


def encoder_for(tokenizer_json: str, words_only: bool = False) -> FragmentEncoder:
    """A new encoder, for one task: a worker process that goes on to other work should not hold on to it.

    ``words_only`` says that the vocabulary drops white space and case.
    """
    if words_only:
        return FragmentEncoder(tokenizer_json, word_ends(), lowered_word)
    return FragmentEncoder(tokenizer_json, forced_boundaries(token_bytes(tokenizer_json)), spaced_word)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [values], names=[*names, name])


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column.

    The ids equal those of the tokenizers library without special tokens added.
    A missing or empty text gets an empty array. A column already named like
    ``ids`` is replaced; all others stay, rows keep their number.
    """
    prepare(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(source.value)
        for batch in batches:
            for part in split_batch(batch, text, ENCODE_BYTES):
                flat, sizes = encoder.encode(part.column(text))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield _replaced(part, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))

    return docs.mapInArrow(encode, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for; special tokens are written out.

    A missing or empty array gives an empty text. Bytes that form no valid
    UTF-8 become replacement characters. A column already named like ``text``
    is replaced.
    """
    prepare(docs.sparkSession)
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(source.value)
        sizes = np.array([len(t) for t in tokens])
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), dtype=np.uint8)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column(ids)
                counts = np.array([len(x) if x is not None else 0 for x in lists], dtype=np.int64)
                values = lists.flatten().to_numpy(zero_copy_only=False)
                joined = copy_ranges(flat, starts[values], sizes[values]).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[values])])[np.cumsum(counts)]
                texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]
                yield _replaced(part, text, pa.array(texts, pa.string()))

    return docs.mapInArrow(decode, _with_column(docs, text, T.StringType()))
