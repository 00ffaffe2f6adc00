"""Byte-level BPE encoding in linear time, and decoding.

Merging pair by pair is replaced by a search from left to right: take the
longest vocabulary entry that starts at the current byte, accept it if it may
stand beside the token before it, else try its next shorter prefix, else step
back. Two tokens may stand side by side exactly if merging their joined bytes
gives the same two tokens, and an encoding in which all neighbours may stand
side by side is the one that merging gives. That test depends on the two
tokens alone, so its answers are remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.llm.texts import each_text

# The split pattern that belongs to the vocabulary: each match is encoded by itself.
# White space is spelled out as the Unicode property, which leaves out the
# separators U+001C to U+001F that \s takes in here.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NEVER = float("inf")

CACHED_PIECES = 600_000
CACHED_PIECE_CHARS = 48
PIECES_AT_A_TIME = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Codec:
    """Encodes and decodes single texts; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The automaton works on text, so each byte stands as the Latin-1 character of its value.
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.widest = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.beside: dict[tuple[str, str], bool] = {}
        self.growths: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.entry: dict[str, str] = {}
        self.pieces = _Pieces(self)
        self.split = regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> bytes:
        packed = self.pieces.__getitem__
        if len(text) <= PIECES_AT_A_TIME:
            return b"".join(map(packed, self.split.findall(text)))
        found = (match.group() for match in self.split.finditer(text))
        parts = []
        while part := b"".join(map(packed, islice(found, PIECES_AT_A_TIME))):
            parts.append(part)
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one match of the split pattern, given as Latin-1 characters."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, widest, known = len(piece), self.widest, self.beside
        out: list[str] = []
        at, dead, token = 0, set(), self._longest(piece[:widest])
        while True:
            end = at + len(token)
            if end not in dead and (not out or (fits := known.get((out[-1], token)))
                                    or fits is None and self._may_follow(out[-1], token)):
                out.append(token)
                if end == size:
                    return [self.ranks[token] for token in out]
                at, token = end, self._longest(piece[end:end + widest])
                continue
            while len(token) == 1:
                dead.add(at)  # no encoding has a token border here
                token = out.pop()
                at -= len(token)
            token = self._entry(token[:-1])

    def _longest(self, ahead: str) -> str:
        """The longest vocabulary entry that ``ahead`` starts with."""
        return self._entry(ahead[:self.automaton.longest_prefix(ahead)])

    def _entry(self, start: str) -> str:
        """``start``, which begins some entry, cut back to an entry; single bytes always are."""
        found = self.entry.get(start)
        if found is None:
            found = start
            while found not in self.ranks:
                found = found[:-1]
            self.entry[start] = found
        return found

    def _may_follow(self, left: str, right: str) -> bool:
        known = self.beside[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` never joins bytes across their border.

        At the border stand the growing end of ``left`` and the growing start
        of ``right``. Whichever would grow at the lower rank does so first,
        unless the two themselves form an entry of lower rank still.
        """
        ends, starts = self._growth(left, 1), self._growth(right, 0)
        i = j = 0
        while True:
            (end, end_grows), (start, start_grows) = ends[i], starts[j]
            across = self.ranks.get(end + start, NEVER)
            if across < end_grows and across <= start_grows and across < NEVER:
                return False
            if end_grows == start_grows == NEVER:
                return True
            if end_grows <= start_grows:
                i += 1
            else:
                j += 1

    def _growth(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one side of a token while it is merged, and the rank at which each part grows."""
        if (token, side) not in self.growths:
            steps, grows = [(token, NEVER)], token
            while len(grows) > 1:
                part = self._merge(grows, 2)[-side]
                steps.append((part, self.ranks[grows]))
                grows = part
            self.growths[token, side] = steps[::-1]
        return self.growths[token, side]

    def _merge(self, data: str, least: int = 1) -> list[str]:
        """The definition of BPE: merge the neighbours of lowest rank, leftmost first, down to ``least`` parts."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            if len(parts) == least:
                return parts
            ranked = [(self.ranks[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.ranks]
            if not ranked:
                return parts
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


class _Pieces(dict):
    """Packed ids by piece of text; filled on demand, emptied when full."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.codec.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


_codecs: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int]) -> Codec:
    """One codec per worker process and vocabulary, so that later tasks find its caches filled."""
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: id, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).

    Special tokens are ordinary text. A null or empty text has no tokens.
    The vocabulary is read where this is called and sent to the tasks (about a
    megabyte).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def build():
        codec = _codec(shared.value)

        def one(text: str) -> tuple:
            ids = codec.encode(text)
            return len(ids) // 4, ids
        return one

    return each_text(docs, build, "n_tokens bigint, ids binary", id_col=id_col, text_col=text_col)


def encode_and_decode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode`, with ``decoded``: the bytes that the ids stand for, to prove the round trip."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def build():
        codec = _codec(shared.value)

        def one(text: str) -> tuple:
            ids = codec.encode(text)
            return len(ids) // 4, ids, codec.decode(ids)
        return one

    return each_text(docs, build, "n_tokens bigint, ids binary, decoded binary", id_col=id_col, text_col=text_col)


def digests(encoded: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Replace the ids and the decoded bytes by their SHA-256, to compare encodings without keeping them."""
    return encoded.select(id_col, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
