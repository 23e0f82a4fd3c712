"""SentencePiece BPE models as a lattice of pieces with one path to every prefix.

A merge order leaves exactly one segmentation of every string, and two
neighbouring pieces of it are always what the model makes of those two pieces
alone. So the last piece of a prefix can be found from the last pieces of
shorter prefixes: it is the one piece that ends there and that the model
keeps apart from the piece before it. Walking a string once therefore gives
the segmentation of every prefix of it.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable

_BPE = 2
_TEXT_PIECES = (1, 4, 5)  # normal, user defined and unused pieces
_BYTE_PIECE = 6


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str, max_pairs: int = 300_000):
        import ahocorasick
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != _BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError(f"{model_file} is not a BPE model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{model_file} changes texts before it encodes them")
        if any("▁" in p.piece.lstrip("▁") for p in proto.pieces):
            raise ValueError(f"{model_file} has pieces that span words")
        self.names = [p.piece for p in proto.pieces]
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in _TEXT_PIECES}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE_PIECE}
        self.longest = max(map(len, pieces))
        # Spaces open a part; no piece holds one after another character, nor joins marks to other characters.
        marks = re.escape(_marks(pieces))
        self._parts = re.compile(f"▁*(?:[{marks}]+|[^▁{marks}]+)|▁+")
        self.unknown = len(self.names)  # stands for any character that is encoded as its bytes
        self.start = -1
        self.spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE_PIECE else
                        p.piece.encode() if p.type in _TEXT_PIECES else b"" for p in proto.pieces]
        self._max_pairs = max_pairs
        self._pairs: dict[tuple[int, int], bool] = {}
        # The same model without the space that it puts before a text, to encode pieces alone.
        rules.add_dummy_prefix = False
        self._bare = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Pieces that no order of merges reaches are never made.
        self._ending = ahocorasick.Automaton()
        for (piece, i), ids in zip(pieces.items(), self.encode_parts(list(pieces))):
            if ids == [i]:
                self._ending.add_word(piece, (i, len(piece)))
        self._ending.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the model keeps these two pieces when they meet."""
        if len(self._pairs) >= self._max_pairs:
            self._pairs.clear()
        kept = self._pairs[left, right] = (left in (self.start, self.unknown) or
                                           self._bare.encode(self.names[left] + self.names[right]) == [left, right])
        return kept

    def extend(self, text: str, last: list[tuple[int, int]]) -> None:
        """Append ``(id, length)`` of the last piece of every longer prefix of ``text`` to ``last``.

        Item 0 is the piece before ``text`` and a length of 0; ``start``
        stands for none. An automaton names the pieces that end at each
        character, the longest first, so no other part of the text is tried.
        """
        pairs, unknown, newest = self._pairs, (self.unknown, 1), len(last) - 1
        for at, found in self._ending.iter(text, max(0, newest + 1 - self.longest)):
            if at < newest:
                continue
            while at > newest:
                last.append(unknown)
                newest += 1
            pair = last[at + 1 - found[1]][0], found[0]
            kept = pairs.get(pair)
            if kept or kept is None and self._stay_apart(*pair):
                last.append(found)
                newest += 1
        last.extend([unknown] * (len(text) - newest))

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The library's ids of parts with marked spaces, all in one call."""
        return self._bare.encode(parts, num_threads=1)

    def parts(self, text: str) -> list[str]:
        """``text`` with marked spaces, cut where no piece goes on."""
        return self._parts.findall("▁" + text.replace(" ", "▁")) if text else []

    def byte_ids(self, character: str) -> list[int]:
        """The ids of a character that has no piece."""
        return [self.bytes[b] for b in character.encode()]


def _marks(pieces: Iterable[str]) -> str:
    """The characters that share a piece with a full stop, directly or through others: no piece joins them to the rest."""
    beside = defaultdict(set)
    for piece in pieces:
        for a, b in itertools.pairwise(piece.lstrip("▁")):
            beside[a].add(b)
            beside[b].add(a)
    found, waiting = {"."}, ["."]
    while waiting:
        new = beside[waiting.pop()] - found
        found |= new
        waiting += new
    return "".join(sorted(found))


@functools.lru_cache(maxsize=4)
def piece_model(model_file: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(model_file)
