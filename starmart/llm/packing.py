"""Packing tokenised examples into training sequences.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens at once.  Among the waiting examples that fit, the one
whose size has the largest dot product with the remaining room goes in next,
so that no single limit is used up early.  Where examples may be cut, the gap
left at the end of a sequence takes the head of a waiting example.

Every task packs the examples it reads, keeping a bounded number waiting;
nothing is shuffled, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_ID_BYTES = 4
_OUTPUT = "start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Consecutive token ids of one example; the first ``prompt`` bear no loss."""

    key: object
    start: int
    ids: memoryview
    prompt: int
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def size(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt

    def cut(self, tokens: int) -> tuple["Piece", "Piece"]:
        """The first ``tokens`` ids and the rest."""
        at, head = tokens * _ID_BYTES, min(self.prompt, tokens)
        return (
            Piece(self.key, self.start, self.ids[:at], head, self.doc_tokens),
            Piece(self.key, self.start + tokens, self.ids[at:], self.prompt - head, self.doc_tokens),
        )


class Packer:
    """Places waiting pieces into sequences, one sequence at a time.  It holds
    ``waiting`` pieces of together about ``most_tokens`` tokens."""

    def __init__(self, limits: Limits, waiting: int, cut: bool, most_tokens: int = 4_000_000):
        self.most_tokens = most_tokens
        self.limits, self.cut, self.count = limits, cut, 0
        self.whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.sizes = np.zeros((waiting, 3), dtype=np.int64)
        self.pieces: list[Piece] = []

    def full(self) -> bool:
        return len(self.pieces) == len(self.sizes) or self._tokens() > self.most_tokens

    def _tokens(self) -> int:
        return int(self.sizes[: len(self.pieces), 0].sum())

    def add(self, piece: Piece) -> None:
        self.sizes[len(self.pieces)] = piece.size()
        self.pieces.append(piece)

    def _take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.sizes[at] = self.sizes[len(self.pieces)]
        return piece

    def _head(self, room: np.ndarray) -> Piece | None:
        """The head of the longest waiting piece that fills ``room``."""
        at = int(np.argmax(self.sizes[: len(self.pieces), 0]))
        piece = self.pieces[at]
        tokens = int(min(room[0], piece.prompt + room[2]))
        if not self.cut or not room[1] or tokens < 1:
            return None
        head, rest = piece.cut(tokens)
        self.pieces[at] = rest
        self.sizes[at] = rest.size()
        return head

    def sequence(self, tokens: int | None = None) -> list[Piece]:
        """Fill one sequence of at most ``tokens`` tokens from what waits."""
        room = self.whole.copy()
        room[0] = tokens or room[0]
        placed: list[Piece] = []
        while self.pieces and room[0] > 0:
            sizes = self.sizes[: len(self.pieces)]
            fits = (sizes <= room).all(axis=1)
            if fits.any():
                gain = (sizes / self.whole) @ (room / self.whole)
                piece = self._take(int(np.argmax(np.where(fits, gain, -1.0))))
            else:
                piece = self._head(room)
                if piece is None:
                    break
            placed.append(piece)
            room -= piece.size()
        return placed

    def until(self, waiting: int) -> Iterator[list[Piece]]:
        """Fill sequences until no more than ``waiting`` pieces are left, and
        half of the tokens that may wait."""
        while len(self.pieces) > waiting or self._tokens() > self.most_tokens // 2:
            yield self.sequence()

    def rest(self) -> Iterator[list[Piece]]:
        """Empty the packer.  Where examples may be cut, what no longer fills
        a sequence goes into ones whose lengths are powers of two, which
        need no padding."""
        while self.pieces:
            left = self._tokens()
            short = self.cut and left < self.limits.tokens
            yield self.sequence(1 << (left.bit_length() - 1) if short else None)


#: Latin letters, each a character of its own in lower case too, and the marks behind them.
_LETTERS, _MARKS = r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+", r"[!-/:-@\[-`{-~]*"
_LETTERS_MARKS = re.compile(f"({_LETTERS})({_MARKS})").fullmatch


class Alphabet(dict):
    """How the tokenizer's model spells a letter, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(part for part, _ in self.split(chr(letter)))
        return self[letter]


#: Token ids of words, four bytes each.
_IDS = pa.large_binary()
_NO_IDS = pa.scalar(b"", _IDS)
_NOTHING = pa.array([], pa.string()), pa.array([], _IDS)


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers; those of
    words seen before are remembered.

    For tokenizers that drop white space and never join what it separates:
    the ids of a text are then those of its words, one after another.  Where
    the tokenizer also ignores case and parts letters from marks behind them,
    ``The``, ``the`` and ``the!!`` are tokenised once, and the tokenizer's
    model gets the letters without a search for word boundaries.
    """

    def __init__(self, path: str, remembered_bytes: int = 30_000_000, longest: int = 64):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # a word takes about 160 bytes with its ids and its place
        self.remembered, self.longest = remembered_bytes // 160, longest
        self.remembered_bytes, self.known = remembered_bytes, _NOTHING
        self.alphabet = Alphabet(self.tokenizer) if self.tokenizer.pre_tokenizer else {}
        self.parts_marks = self._whole("Wörd#,!") == self._letters("wörd") + self._whole("#,!")

    def _whole(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        return _packed([token.id for token in self.model.tokenize(word.translate(self.alphabet))])

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= self.longest:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        parts = _LETTERS_MARKS(word) if self.parts_marks else None
        if parts is None:
            return self._remember(word, self._whole(word))
        letters, marks = parts.groups()
        letters = letters.lower()
        ids = self.get(letters)
        if ids is None:
            # most new words stay rare: their other spellings would only take room
            ids = self._remember(letters, self._letters(letters))
            return ids + self[marks] if marks else ids
        return self._remember(word, ids + self[marks] if marks else ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of ``texts``; a word that many of them hold is looked up once."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()), "\n", " "), " ")
        words = split.values.dictionary_encode()
        ids = self._distinct(words.dictionary).take(words.indices)
        return (joined.as_py() for joined in pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), _NO_IDS))

    def _distinct(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``."""
        if not self.parts_marks:
            return self._looked_up(words)
        parts = pc.extract_regex(words, f"^(?P<letters>{_LETTERS})(?P<marks>{_MARKS})$")
        letters = pc.utf8_lower(pc.struct_field(parts, "letters")).dictionary_encode()
        marks = pc.struct_field(parts, "marks").dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._known_letters(letters.dictionary).take(letters.indices),
            self._looked_up(marks.dictionary).take(marks.indices),
            _NO_IDS,
        )
        other = parts.is_null()
        return pc.replace_with_mask(ids, other, self._looked_up(words.filter(other)))

    def _looked_up(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self.__getitem__, _strings(words)), _IDS)

    def _known_letters(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``, all lower-case letters.  These are most
        of the different words, so they are remembered in arrays, which take a
        fraction of the room."""
        known, ids = self.known
        at = pc.index_in(words, known)
        new = words.filter(at.is_null())
        ids = pa.concat_arrays([ids, pa.array(map(self._letters, _strings(new)), _IDS)])
        at = pc.replace_with_mask(at, at.is_null(), pa.array(range(len(known), len(ids)), pa.int32()))
        found = ids.take(at)
        self.known = pa.concat_arrays([known, new]), ids
        if self._room() > self.remembered_bytes:
            self.known = words, found
        if self._room() > self.remembered_bytes:
            self.known = _NOTHING
        return found

    def _room(self) -> int:
        """Bytes taken by the remembered letters, with about 40 for each word while it is searched for."""
        return sum(part.nbytes for part in self.known) + 40 * len(self.known[0])


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _portions(batch: pa.RecordBatch, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch``, about so many bytes of text at a time."""
    lengths = pc.add(pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])).cast(pa.int64())
    cuts = np.flatnonzero(np.diff(lengths.to_numpy().cumsum() // size)) + 1
    for first, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(first, end - first)


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    prompt: str | None = None,
    cut: bool = True,
    waiting: int = 1000,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text), each followed by ``end_id``.

    ``prompt`` names a column whose tokens precede the text and bear no loss.
    Returns one row per piece: doc_id, start and length in the example's ids,
    loss_tokens, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence.  Null texts count as empty.  With
    ``cut=False`` examples stay whole, and one that exceeds a limit by itself
    fails the job.  ``tokenizer_path`` must be readable on every executor.
    """
    columns = [F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    columns.append((F.coalesce(prompt, F.lit("")) if prompt else F.lit("")).alias("prompt"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(sequences: Iterator[list[Piece]], packer: Packer, key_type: pa.DataType) -> pa.RecordBatch:
        out = []
        for placed in sequences:
            if not placed:
                raise ValueError("an example exceeds the limits of a sequence")
            number = (TaskContext.get().partitionId() << 33) + packer.count
            packer.count += 1
            offset = 0
            for p in placed:
                out.append((p.key, p.start, p.length, p.length - p.prompt, bytes(p.ids), p.doc_tokens, number, offset))
                offset += p.length
        names = ["doc_id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"]
        types = {"doc_id": key_type, "ids": pa.binary()}
        columns = zip(*out) if out else [()] * len(names)
        return pa.record_batch([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_path), Packer(limits, waiting, cut)
        key_type = None
        for portion in (portion for batch in batches for portion in _portions(batch)):
            key_type = portion["doc_id"].type
            heads, bodies = tokenizer.encode_all(portion["prompt"]), tokenizer.encode_all(portion["text"])
            for key, head, body in zip(portion["doc_id"].to_pylist(), heads, bodies):
                ids = memoryview(head + body + end)
                packer.add(Piece(key, 0, ids, len(head) // _ID_BYTES, len(ids) // _ID_BYTES))
                if packer.full():
                    yield rows(packer.until(waiting // 2), packer, key_type)
        if packer.pieces:
            yield rows(packer.rest(), packer, key_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*columns).mapInArrow(pack, f"doc_id {id_type}, {_OUTPUT}")
