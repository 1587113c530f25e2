"""Texts as ids of a sentence-piece vocabulary, and back.

The vocabulary is a public ``.model`` file of the byte-pair kind.  A text is cut
into words where no piece can reach across, and a batch's new words are merged
together: all their symbols lie in one flat array, every round finds the best
pair of each word, merges it wherever the word has it, leftmost first, and
closes the gaps, until no word has a pair left.  Known words are looked up.
"""

from __future__ import annotations

import codecs
import os
from functools import lru_cache
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # how pieces write a space
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces
CODE_POINTS = 0x110000
KNOWN_WORDS = 1 << 19  # kept by a worker before it starts anew
BLOCK_CHARS = 1 << 22  # encoded at a time

# Every byte that is not part of a character gives one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Pieces:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, {p.type for p in spec.pieces}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or spec.trainer_spec.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only byte-pair vocabularies with byte fallback that keep texts as they are can be used")
        self.size = len(spec.pieces)
        text = [p.piece.replace(SPACE, " ") for p in spec.pieces]
        ids = {text[i]: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}

        # Merges: a pair of symbols, and the piece that it makes.  Pieces of equal score are equally good.
        pairs = [(ids[w[:k]] * self.size + ids[w[k:]], i) for w, i in ids.items()
                 for k in range(1, len(w)) if w[:k] in ids and w[k:] in ids]
        self.slots = 1 << (8 * len(pairs)).bit_length()  # most lie empty, so that a pair is found at once
        self.pairs, self.made = np.full(self.slots, -1), np.full(self.slots, self.size)
        for (pair, i), slot in zip(pairs, self._slot(np.array([p for p, _ in pairs])).tolist(), strict=True):
            while self.pairs[slot] >= 0:
                slot = (slot + 1) % self.slots
            self.pairs[slot], self.made[slot] = pair, i
        score = np.array([-p.score for p in spec.pieces])
        self.order = np.append(np.unique(score, return_inverse=True)[1], self.size)  # the last: no merge

        # A character that is no piece is a symbol above all pieces.
        self.symbol = np.arange(self.size, self.size + CODE_POINTS)
        for w, i in ids.items():
            if len(w) == 1:
                self.symbol[ord(w)] = i

        # Which characters stand next to each other in a piece; elsewhere words can be cut.
        long = [w for w in ids if len(w) > 1]
        letters = sorted({c for w in long for c in w})
        self.letter = np.zeros(CODE_POINTS, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1,) * 2, bool)
        next_to = {w[k:k + 2] for w in long for k in range(len(w) - 1)}
        self.joined[tuple(self.letter[[ord(p[k]) for p in next_to]] for k in (0, 1))] = True
        self.space_starts = all(" " not in w.lstrip(" ") for w in long)  # a word, after any other character
        self.alone = np.array([c < 128 and c != ord(" ") and chr(c) not in letters for c in range(256)])

        self.bytes_id = np.zeros(256, np.int64)
        self.surface = [t.encode() for t in text]
        self.control = {i for i, p in enumerate(spec.pieces) if p.type == CONTROL}
        for i, p in enumerate(spec.pieces):
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.bytes_id[value], self.surface[i] = i, bytes([value])
            elif p.type == UNKNOWN:
                self.surface[i] = spec.trainer_spec.unk_surface.encode()
            elif p.type == CONTROL:
                self.surface[i] = b""
        self.normal = set(ids.values())
        self._forget()

    def _forget(self) -> None:
        self.known = Numbered()
        self.known_ids, self.known_ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        parts = [b" " + text.replace(SPACE, " ").encode() if text else b"" for text in texts]
        text_ends = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        start, space = self.alone[data], data == ord(" ")
        start[1:] |= start[:-1].copy()
        if self.space_starts:
            start[1:] |= space[1:] & ~space[:-1]
        start[text_ends[:-1][np.diff(text_ends) > 0]] = True
        start = np.append(np.flatnonzero(start), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)])
        words = words.dictionary_encode()

        if len(self.known) > KNOWN_WORDS:
            self._forget()
        before = len(self.known)
        number = np.array([self.known[w] for w in words.dictionary.to_pylist()], np.int64)
        word = number[words.indices.to_numpy()]
        new = list(islice(self.known, before, None))
        if new:
            ids, sizes = self._merged(new)
            self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])
            self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + np.cumsum(sizes)])
        starts, sizes = self.known_ends[word], self.known_ends[word + 1] - self.known_ends[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.known_ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return ids, np.diff(ends[np.searchsorted(start, text_ends)])

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` one after another, and how many each has."""
        spelt = b"".join(words)
        chars = np.frombuffer(spelt.decode().encode("utf-32-le"), np.uint32)
        begins = (np.frombuffer(spelt, np.uint8) & 0xC0) != 0x80  # a character
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])[begins]
        letter = self.letter[chars]
        cut = (word[1:] != word[:-1]) | ~self.joined[letter[:-1], letter[1:]]
        symbols = self._rounds(self.symbol[chars], np.concatenate([[0], np.cumsum(cut)]))
        left = symbols >= 0
        symbols, word, chars = symbols[left], word[left], chars[left]

        # Characters without a piece become the ids of their bytes.
        unknown = symbols >= self.size
        n_bytes = np.where(unknown, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
        ids = np.repeat(symbols, n_bytes)
        spelt = np.frombuffer(chars[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(unknown, n_bytes)] = self.bytes_id[spelt]
        return ids, np.bincount(word, n_bytes, len(words)).astype(np.int64)

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``size`` if none."""
        pair = left * self.size + right
        slot = self._slot(pair)
        found = self.pairs[slot]
        look = np.flatnonzero((found != pair) & (found >= 0))
        while len(look):  # another pair has the slot
            slot[look] = (slot[look] + 1) % self.slots
            found[look] = self.pairs[slot[look]]
            look = look[(found[look] != pair[look]) & (found[look] >= 0)]
        return np.where((found == pair) & (right < self.size), self.made[slot], self.size)

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair * 0x9E3779B97F4A7C1 >> 20) % self.slots

    def _rounds(self, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """``symbol`` after all merges; -1 where one has gone into its left neighbour.

        ``word`` ascends; symbols of different words never merge.
        """
        out, at, none = np.full(len(symbol), -1), np.arange(len(symbol)), self.size
        made = np.full(len(symbol), none)  # by each symbol and the next
        made[:-1] = np.where(word[1:] == word[:-1], self._made_of(symbol[:-1], symbol[1:]), none)
        while len(symbol):
            rank = self.order[made]
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbol))))
            going = best < none
            if not going.all():
                out[at[~going]] = symbol[~going]
                symbol, word, at, made, rank, best = (x[going] for x in (symbol, word, at, made, rank, best))
                if not len(symbol):
                    break
            # Every place of the best pair; of places that overlap, every other one from the left.
            place = np.flatnonzero(rank == best)
            first = np.concatenate([[True], np.diff(place) > 1])
            place = place[(place - place[first][np.cumsum(first) - 1]) % 2 == 0]
            new = made[place]

            # A merge may make a pair that is as good or better.  That one comes before the places further right.
            padded, owner = np.concatenate([symbol, [0, 0]]), np.concatenate([word, [-1, -1]])
            before = np.where(np.concatenate([[False], np.diff(place) == 2]), np.roll(new, 1), padded[place - 1])
            sooner = np.minimum(
                np.where(owner[place - 1] == word[place], self.order[self._made_of(before, new)], none),
                np.where(owner[place + 2] == word[place], self.order[self._made_of(new, padded[place + 2])], none),
            ) <= best[place]
            if sooner.any():
                passed = np.cumsum(sooner) - sooner
                first = np.concatenate([[True], np.diff(word[place]) > 0])
                keep = passed == passed[first][np.cumsum(first) - 1]
                place, new = place[keep], new[keep]

            symbol[place] = new
            stale = np.zeros(len(symbol), bool)
            stale[place] = stale[place - (place > 0)] = True
            stays = np.ones(len(symbol), bool)
            stays[place + 1] = False
            # The symbol before a merged pair may itself have gone; then the one before that meets a new neighbour.
            stale[place[place > 1] - 2] = True
            symbol, word, at, made, stale = (x[stays] for x in (symbol, word, at, made, stale))
            look = np.flatnonzero(stale)
            after = np.minimum(look + 1, len(symbol) - 1)
            made[look] = np.where((after > look) & (word[after] == word[look]),
                                  self._made_of(symbol[look], symbol[after]), none)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts before a text goes."""
        # Bytes on either side of a control piece never make one character.
        runs = [ids] if self.control.isdisjoint(ids) else [
            list(group) for control, group in groupby(ids, self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first in self.normal and text.startswith(" ") else text


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The encoder of a model file's content, one per worker."""
    return Pieces(model)


def model_bytes(path: str | None = None) -> bytes:
    """Content of a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """``array<int>``: the ids of each whole text, without begin or end ids; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        values, ids, sizes, block, held = texts.to_pylist(), [], [], [], 0
        for i, value in enumerate(values):
            block.append(value or "")
            held += len(block[-1])
            if held >= BLOCK_CHARS or i + 1 == len(values):
                for found, to in zip(pieces(model).encode(block), (ids, sizes), strict=True):
                    to.append(found)
                block, held = [], 0
        ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encoded(text).alias("ids")


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of each array of ids; null gives null."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        decode, flat, ends = pieces(model).decode, arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.tolist()
        texts = (decode(flat[a:b].tolist()) for a, b in pairwise(ends))
        return pa.array([t if valid else None for t, valid in zip(texts, arrays.is_valid().tolist(), strict=True)], pa.string())

    return decoded(ids)
