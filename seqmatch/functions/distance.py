"""Edit-distance kernels used inside Spark tasks.

Spark's built-in ``levenshtein`` fills the whole dynamic-programming matrix one
cell at a time; for two 1,450-base sequences that is about 2 million cells and
roughly 20 ms per pair.  The kernels here compute the same exact distance with
the bit-parallel formulation of Myers (JACM 46, 1999) in Hyyro's form for
global distance: one machine step per text character updates a whole column
of the matrix.  Many samples are packed side by side in one Python integer
(one "lane" per sample), so a single pass over a reference scores a whole batch
of samples against it.  Each lane is masked after every step, so carries and
shifts never cross from one lane into the next.

Most sequences differ in few places, so a band around the main diagonal of the
matrix tells their distance.  Such bands are filled first, for many samples at
once in numpy words; a pair goes on to a wider band, and at last to the whole
matrix, until its distance is proven.

These are small per-batch helpers: Spark partitions the samples, ships batches
through Arrow, and does all joining, ranking and aggregation itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import zip_longest

import numpy as np

# Samples packed into one integer per pass; larger ints only add memory traffic.
MAX_LANES = 512

# Widths of bands in words of 64 rows.  A pass fills so many words together, and fewer pairs than BAND_FEW gain nothing from it.
BAND_WORDS, BAND_PASS, BAND_FEW = (1, 2, 4, 8), 4096, 32

# Samples of like length that are compared together.
BAND_GROUP = 8192

# Distances held at once while the nearest part of each sample is searched.
PART_CELLS = 1 << 21

# Characters in a row that a part of a sample has in common with a member, unless an edit lies among them.
PART_GRAM = 12

# Members that a sample is aligned with in one go while the best of many is searched.
BEST_ROUND = 32

# Texts of a list of pairs that are compared with their partners together.
PAIR_TEXTS = 16

# A text so many times as long as another often holds all its characters in order.
FAR_LONGER = 3

# With more edits allowed, filling the matrix takes less time than following its diagonals.
NEAR_EDITS = 64

# From this length on, pairs are first searched for at most one edit in so many characters.
LONG_TEXT, EDIT_SHARE = 8_000, 60


def _codes(texts: Sequence[str], width: int) -> np.ndarray:
    """Code points of each text, left-aligned in a zero-padded (n, width) matrix."""
    out = np.zeros((len(texts), width), dtype=np.uint32)
    for i, t in enumerate(texts):
        if t:
            out[i, : len(t)] = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32)
    return out


def _to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, axis=None, bitorder="little").tobytes(), "little")


def _lane_popcounts(value: int, lanes: int, width: int) -> np.ndarray:
    raw = np.frombuffer(value.to_bytes(lanes * width // 8, "little"), dtype=np.uint8)
    return np.unpackbits(raw.reshape(lanes, width // 8), axis=1).sum(axis=1, dtype=np.int64)


def _packed_columns(patterns: Sequence[str], text: str, anywhere: bool = False) -> tuple[int, int, int]:
    """Where the last column of each pattern's matrix with ``text`` rises and falls, and the width of a lane.

    With ``anywhere``, patterns may begin at any character at no cost.
    """
    lanes = len(patterns)
    lengths = np.fromiter((len(p) for p in patterns), dtype=np.int64, count=lanes)
    # One spare bit above the longest pattern catches the top carry; bytes keep
    # lanes aligned for the final popcount.
    width = int((lengths.max() + 1 + 7) // 8 * 8)
    codes = _codes(patterns, width)
    in_lane = np.arange(width)[None, :] < lengths[:, None]
    valid = _to_int(in_lane)
    first = np.zeros((lanes, width), dtype=bool)
    first[:, 0] = True
    low = _to_int(first)
    # Every value stays inside the lanes' bits, so XOR with all of them is
    # the complement there; it keeps the integers non-negative, which CPython
    # handles faster than the two's-complement view that ``~`` implies.
    full = (1 << (lanes * width)) - 1
    peq = {c: _to_int((codes == ord(c)) & in_lane) for c in set(text)}
    pv, mv = 0 if anywhere else valid, 0
    # Bits above a lane's pattern never reach lower bits (carries and shifts
    # run upwards); a bit shifted out of a lane's top lands on the next lane's
    # bit 0, which ``| low`` sets anyway; ``& valid`` on pv keeps carries in.
    for c in text:
        eq = peq[c]
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = ((mv | ((xh | pv) ^ full)) << 1) | low
        mh = (pv & xh) << 1
        pv = (mh | ((xv | ph) ^ full)) & valid
        mv = ph & xv
    return pv, mv, width


def _packed_pass(patterns: Sequence[str], text: str) -> np.ndarray:
    """Unit-cost distance of every pattern to ``text`` in one bit-parallel pass."""
    pv, mv, width = _packed_columns(patterns, text)
    # Last column: D[m][n] = n + sum of its vertical deltas.
    return len(text) + _lane_popcounts(pv, len(patterns), width) - _lane_popcounts(mv, len(patterns), width)


def _end_distances(patterns: Sequence[str], text: str, anywhere: bool) -> np.ndarray:
    """Distance of ``text`` to the part of each pattern that ends at each place, one row per pattern.

    The part is the whole beginning or, with ``anywhere``, the nearest one.
    Past a pattern's end its last distance is repeated.
    """
    pv, mv, width = _packed_columns(patterns, text, anywhere)
    out = np.full((len(patterns), width + 1), len(text), np.int32)
    for value, sign in ((pv, 1), (mv, -1)):
        raw = np.frombuffer(value.to_bytes(len(patterns) * width // 8, "little"), np.uint8)
        steps = np.unpackbits(raw.reshape(len(patterns), width // 8), axis=1, bitorder="little")
        out[:, 1:] += sign * np.cumsum(steps, axis=1, dtype=np.int32)
    return out


def _lane_groups(texts: Sequence[str], rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` of ``texts``, sorted by length, in groups of like length whose distances fit in memory."""
    lengths = np.array([len(texts[i]) for i in rows])
    while len(rows):
        longest = int(lengths[len(rows) - 1])
        like = len(rows) - int(np.searchsorted(lengths[:len(rows)], longest - longest // 4 - 64))
        n = max(1, min(MAX_LANES, PART_CELLS // longest, like))
        yield rows[-n:]
        rows = rows[:-n]


def _part_keys(text: str, gram: int = PART_GRAM) -> np.ndarray:
    """A hash of the ``gram`` characters from each place on."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    keys = np.zeros(max(0, len(codes) - gram + 1), np.uint64)
    for k in range(gram if len(keys) else 0):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(keys)]
    return keys


def gram_parities(texts: Sequence[str], gram: int = PART_GRAM, words: int = 4) -> np.ndarray:
    """``64 * words`` bits per text, as numbers: whether grams of each hash occur in it an odd number of times.

    An edit replaces at most ``gram`` grams, so it changes at most twice as many bits.
    """
    bits = np.zeros((len(texts), 64 * words), bool)
    for i, text in enumerate(texts):
        place = ((_part_keys(text, gram) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(64 * words)
        bits[i] = np.bincount(place.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits, axis=1).view(np.int64)


@lru_cache(maxsize=4)
def _part_grams(refs: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all members, sorted, and how often each occurs in each member."""
    keys = [_part_keys(r) for r in refs]
    known = np.unique(np.concatenate(keys))
    return known, np.stack([np.bincount(np.searchsorted(known, k), minlength=len(known)) for k in keys]).astype(np.float32)


def _part_bounds(texts: Sequence[str], refs: tuple[str, ...]) -> np.ndarray:
    """Least possible distance of each member to any part of each text, one row per text.

    An edit changes at most ``PART_GRAM`` of a member's grams; all others occur in the text.
    """
    known, counts = _part_grams(refs)
    low = np.zeros((len(texts), len(refs)), np.int64)
    for i, text in enumerate(texts if len(known) else []):
        keys = _part_keys(text)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        absent = np.ones(len(known), np.float32)
        absent[at[known[at] == keys]] = 0
        low[i] = -(-(counts @ absent).astype(np.int64) // PART_GRAM)
    return low


def nearest_parts(samples: Sequence[str | None], refs: Sequence[str]) -> list[tuple[int, int, int, int] | None]:
    """``(member, distance, start, length)`` of the part of each sample that is nearest to a whole member.

    The member has the least distance for its length, then comes first in
    ``refs``.  Of the parts at that distance, the one that starts first and
    then ends last is taken; ``start`` counts from 0.  Null and empty samples
    give null.  Only members that may be the nearest by what they have in common
    with a sample are aligned with it.
    """
    texts = sorted({s for s in samples if s}, key=lambda s: (len(s), s)) if refs else []
    if not texts:
        return [None] * len(samples)
    low = 100.0 * _part_bounds(texts, tuple(refs)) / np.array([len(r) for r in refs])
    first = low.argmin(axis=1)
    best, distance, pct = first.copy(), np.zeros(len(texts), np.int64), np.full(len(texts), np.inf)

    def align(j: int, rows: np.ndarray) -> None:
        for some in _lane_groups(texts, rows):
            least = _end_distances([texts[i] for i in some], refs[j], anywhere=True).min(axis=1)
            share = 100.0 * least / len(refs[j])
            wins = (share < pct[some]) | ((share == pct[some]) & (j < best[some]))
            best[some[wins]], distance[some[wins]], pct[some[wins]] = j, least[wins], share[wins]

    for j in np.unique(first).tolist():
        align(j, np.flatnonzero(first == j))
    for j in range(len(refs)):
        may_win = (low[:, j] < pct) | ((low[:, j] == pct) & (j < best))
        align(j, np.flatnonzero(may_win & (first != j)))

    found: dict[str, tuple[int, int, int, int]] = {}
    for j in np.unique(best).tolist():
        for some in _lane_groups(texts, np.flatnonzero(best == j)):
            group = [texts[i] for i in some]
            # Read backwards, the place where a part ends is the one where it starts.
            back = _end_distances([t[::-1] for t in group], refs[j][::-1], anywhere=True)
            starts = [len(t) - int(np.flatnonzero(b[:len(t) + 1] == d)[-1])
                      for t, d, b in zip(group, distance[some], back, strict=True)]
            rest = [t[at:] for t, at in zip(group, starts, strict=True)]
            ends = _end_distances(rest, refs[j], anywhere=False)
            for text, at, part, d, e in zip(group, starts, rest, distance[some].tolist(), ends, strict=True):
                found[text] = (j, d, at, int(np.flatnonzero(e[:len(part) + 1] == d)[-1]))
    return [found.get(s) for s in samples]


def _windows(text: str) -> np.ndarray:
    """The eight characters from each place on, as one number; texts are Latin-1."""
    data = np.frombuffer(text.encode("latin-1") + bytes(8), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8")[:, 0]


def few_edits(a: str, b: str, most: int) -> int | None:
    """Distance of two Latin-1 texts if it is at most ``most``, else None.

    For each number of edits, finds how far every diagonal of the matrix gets:
    an edit from where it or its neighbours got before, then along all equal
    characters.  The work follows the edits, not the product of the lengths.
    """
    if abs(len(a) - len(b)) > most:
        return None
    bytes_a, bytes_b = (np.frombuffer(t.encode("latin-1"), np.uint8) for t in (a, b))
    wide_a, wide_b = _windows(a), _windows(b)
    goal, reach = len(b) - len(a), np.full(2 * most + 3, -2, np.int64)  # place in a, by diagonal
    for edits in range(most + 1):
        low, high = most + 1 - edits, most + 2 + edits
        diagonal = np.arange(low, high) - most - 1  # place in b less place in a
        if edits:
            at = np.maximum(np.maximum(reach[low:high] + 1, reach[low - 1:high - 1]), reach[low + 1:high + 1] + 1)
        else:
            at = np.zeros(1, np.int64)
        end = np.minimum(len(a), len(b) - diagonal)  # of the diagonal
        at = np.minimum(at, end)
        going = np.flatnonzero((at < end) & (at >= 0) & (at + diagonal >= 0))
        for _ in range(4):
            if not len(going):
                break
            differ = wide_a[at[going]] ^ wide_b[at[going] + diagonal[going]]
            same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8).astype(np.int64)
            at[going] = np.minimum(at[going] + same, end[going])
            going = going[(same == 8) & (at[going] < end[going])]
        for k in going.tolist():  # few diagonals go on for long
            place, step = int(at[k]), 256
            while place < end[k]:
                stop = min(place + step, int(end[k]))
                unequal = bytes_a[place:stop] != bytes_b[place + diagonal[k]:stop + diagonal[k]]
                if unequal.any():
                    place += int(unequal.argmax())
                    break
                place, step = stop, 4 * step
            at[k] = place
        reach[low:high] = at
        if abs(goal) <= edits and at[goal + edits] >= len(a):
            return edits
    return None


def near_distance(a: str, b: str, most: int) -> int:
    """Distance of two texts if it is at most ``most``, else -1.

    As in :func:`few_edits`, diagonals are followed along equal characters; each
    stretch of them is found by comparing the texts as whole numbers.
    """
    if most > NEAR_EDITS and abs(len(a) - len(b)) <= most:
        found = int(unit_distances([a], b)[0])
        return found if found <= most else -1
    goal = len(b) - len(a)  # place in b less place in a, at the end
    coding, size = ("ascii", 8) if a.isascii() and b.isascii() else ("utf-32-le", 32)
    number_a, number_b = (int.from_bytes(t.encode(coding), "little") for t in (a, b))
    reach: dict[int, int] = {}  # place in a, by diagonal
    for edits in range(most + 1):
        now: dict[int, int] = {}
        for d in range(max(-edits, goal - most + edits), min(edits, goal + most - edits) + 1):
            at = max(reach.get(d, -2) + 1, reach.get(d - 1, -2), reach.get(d + 1, -2) + 1) if edits else 0
            end = min(len(a), len(b) - d)
            at = min(at, end)
            if at < 0 or at + d < 0:
                continue
            soon = min(at + 8, end)  # most diagonals end at once
            while at < soon and a[at] == b[at + d]:
                at += 1
            if at < soon or at == end:
                now[d] = at
                continue
            differ = (number_a >> size * at) ^ (number_b >> size * (at + d))
            now[d] = min(at + ((differ & -differ).bit_length() - 1) // size, end) if differ else end
        if now.get(goal, -1) >= len(a):
            return edits
        reach = now
    return -1


def _letter_bits(patterns: Sequence[str], letters: set[str]) -> dict[str, np.ndarray]:
    """Where each letter stands in each pattern: bits in words, one column per pattern, with room around them."""
    room = BAND_WORDS[-1]
    width = -(-max(map(len, patterns)) // 64) * 64
    codes = _codes(patterns, width)
    out = {}
    for c in letters:
        bits = np.zeros((width // 64 + 3 * room + 2, len(patterns)), np.uint64)
        bits[room:room + width // 64] = np.packbits(codes == ord(c), axis=1, bitorder="little").view("<u8").T
        out[c] = bits
    return out


def _add(a: np.ndarray, b: np.ndarray) -> None:
    """Add ``b`` to ``a``; each column is one number, its lowest word first."""
    np.add(a, b, out=a)
    carry = a[:-1] < b[:-1]
    for k in range(1, len(a)):
        if k > 1:
            carry[k - 1] |= over
        np.add(a[k], carry[k - 1], out=a[k])
        over = (a[k] == 0) & carry[k - 1]


def _columns(texts: Sequence[str], starts: np.ndarray) -> Iterator[list[tuple[str, int, int]]]:
    """For each place, the letters that the texts have there, each with the columns of ``starts`` that it covers."""
    spans = list(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True))
    for letters in zip_longest(*texts):
        runs: list[tuple[str, int, int]] = []
        for c, (start, stop) in zip(letters, spans, strict=True):
            if c is None:
                continue
            if runs and runs[-1][0] == c and runs[-1][2] == start:
                start = runs.pop()[1]
            runs.append((c, start, stop))
        yield runs


def _band_pass(bits: dict[str, np.ndarray], lengths: np.ndarray, texts: str | Sequence[str], words: int,
               starts: np.ndarray | None = None, foreign: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each pattern to its text by ways within a band of ``64 * words`` diagonals, and whether it is proven.

    Patterns ``starts[k]`` to ``starts[k + 1]`` are compared with ``texts[k]``,
    or all with one text, and ``foreign`` counts their characters that the text
    lacks.  The band moves down by one row with every character.  A way that
    leaves it needs so many characters of the text alone, and besides them an
    edit for every foreign character, that a distance up to their number is the
    true one.  An unproven distance is never too low.
    """
    if isinstance(texts, str):
        texts, starts = [texts], np.array([0, len(lengths)])
    sizes = [len(t) for t in texts]
    n, rows, room = np.repeat(sizes, np.diff(starts)), 64 * words, 64 * BAND_WORDS[-1]
    longer = lengths - n
    above = min(max((rows - 1 - int(np.median(longer))) // 2, 0), rows - 1)  # diagonals above the main one
    one, top = np.uint64(1), np.uint64(63)
    shifts = [np.uint64(k) for k in range(65)]
    start = ((1 << rows) - (1 << above)).to_bytes(8 * words, "little")  # rows before the first rise nowhere
    rise = np.repeat(np.frombuffer(start, "<u8")[:, None], len(lengths), axis=1)
    fall, x, d, low = (np.zeros_like(rise) for _ in range(4))
    equal, last = np.zeros(len(lengths), np.uint64), np.zeros(len(lengths), np.uint64)
    met = np.zeros((words + 1, len(lengths)), np.uint64)
    distance = np.zeros(len(lengths), np.int64)
    # From the band's last row back up to the row where each pattern ends.
    ends = longer + above
    place = np.arange(rows).reshape(words, 64, 1)
    for j, runs in enumerate(_columns(texts, starts)):
        word, shift = divmod(j - above + room, 64)
        if len(runs) == 1:
            at = bits[runs[0][0]][word:word + words + 1]
            at = at if runs[0][2] - runs[0][1] == len(lengths) else met
        else:
            at = met
        if at is met:
            for c, begin, end in runs:
                met[:, begin:end] = bits[c][word:word + words + 1, begin:end]
        if shift:
            np.right_shift(at[:-1], shifts[shift], out=x)
            np.left_shift(at[1:], shifts[64 - shift], out=d)
            np.bitwise_or(x, d, out=x)
        else:
            x[:] = at[:-1]
        np.bitwise_and(x, rise, out=d)
        if words == 1:
            np.add(d, rise, out=d)
        else:
            _add(d, rise)
        np.bitwise_xor(d, rise, out=d)
        np.bitwise_or(d, x, out=d)
        np.bitwise_or(d, fall, out=d)  # where the diagonal step costs nothing
        np.right_shift(d[-1], top, out=last)
        np.add(equal, last, out=equal)
        np.bitwise_and(d, rise, out=low)
        np.bitwise_or(d, rise, out=x)
        np.invert(x, out=x)
        np.bitwise_or(x, fall, out=x)
        np.right_shift(d, one, out=rise)
        if words > 1:
            np.left_shift(d[1:], top, out=d[1:])
            np.bitwise_or(rise[:-1], d[1:], out=rise[:-1])
        np.bitwise_and(rise, x, out=fall)
        np.bitwise_or(rise, x, out=rise)
        np.invert(rise, out=rise)
        np.bitwise_or(rise, low, out=rise)
        if j + 1 in sizes:
            done = np.flatnonzero(n == j + 1)
            inside = np.packbits((place >= ends[done]) & (place < rows - 1), axis=1, bitorder="little").transpose(0, 2, 1)
            inside = np.ascontiguousarray(inside).view("<u8")[:, :, 0]
            change = (np.bitwise_count(rise[:, done] & inside).sum(axis=0, dtype=np.int64)
                      - np.bitwise_count(fall[:, done] & inside).sum(axis=0, dtype=np.int64))
            distance[done] = rows - 1 - above + j + 1 - equal[done].astype(np.int64) - change
    over = above + 1 + np.maximum(above + 1 + longer, foreign)
    under = np.maximum(rows - above - longer, 0) + np.maximum(rows - above, foreign)
    return distance, (ends >= 0) & (ends < rows) & (distance <= np.minimum(over, under))


def _banded(patterns: Sequence[str], texts: Sequence[str], wanted: np.ndarray) -> np.ndarray:
    """Distance of each ``wanted`` pair of a pattern and a text, -1 where no band proves it; patterns are of like length."""
    out = np.full(wanted.shape, -1, np.int64)
    lengths = np.array([len(p) for p in patterns])
    bits = _letter_bits(patterns, set().union(*texts))
    held = {c: np.bitwise_count(b).sum(axis=0, dtype=np.int64) for c, b in bits.items()}
    foreign = np.stack([lengths - sum(held[c] for c in set(t)) for t in texts], axis=1)
    apart = np.abs(lengths[:, None] - np.array([len(t) for t in texts]))
    width = np.where(wanted & (apart < 64 * BAND_WORDS[-1]), apart + 1, 1 << 40)  # rows that a band needs at least
    for words in BAND_WORDS:
        text, row = np.nonzero(width.T <= 64 * words)
        if len(row) < BAND_FEW:
            continue
        for part in np.array_split(np.arange(len(row)), -(-len(row) * words // BAND_PASS)):
            i, j = row[part], text[part]
            some, starts = np.unique(j, return_index=True)
            letters = set().union(*[texts[k] for k in some])
            distance, proven = _band_pass({c: bits[c][:, i] for c in letters}, lengths[i], [texts[k] for k in some], words,
                                          np.append(starts, len(j)), foreign[i, j])
            out[i[proven], j[proven]] = distance[proven]
            # The true distance is no larger, so a band of that width will do.
            enough = np.minimum(distance, 2 * (distance - foreign[i, j]) + apart[i, j]) + 2
            width[i, j] = np.where(proven, 1 << 40, np.maximum(enough, 64 * words + 1))
    return out


def _holds(text: str, other: str) -> bool:
    """Whether ``text`` has the characters of ``other`` in their order, so that insertions alone tell the two apart."""
    rest = iter(text)
    return all(c in rest for c in other)


def _distances(patterns: Sequence[str], texts: Sequence[str], wanted: np.ndarray | None = None) -> np.ndarray:
    """Levenshtein distance of every pattern to every text, or of the ``wanted`` pairs alone, else -1.

    Patterns are grouped by length so that one long outlier does not widen
    every lane of its batch.
    """
    out = np.full((len(patterns), len(texts)), -1, np.int64)
    left = np.ones(out.shape, bool) if wanted is None else wanted.copy()
    order = np.argsort([len(p) for p in patterns], kind="stable")
    for j, text in enumerate(texts):
        if not text:
            out[left[:, j], j] = [len(patterns[i]) for i in np.flatnonzero(left[:, j])]
        elif len(text) >= LONG_TEXT and text.isascii():  # long texts are mostly compared with near ones
            for i in np.flatnonzero(left[:, j]):
                if len(patterns[i]) >= LONG_TEXT and patterns[i].isascii():
                    found = few_edits(patterns[i], text, len(text) // EDIT_SHARE)
                    out[i, j] = -1 if found is None else found
    sizes, lengths = np.array([len(p) for p in patterns])[:, None], np.array([len(t) for t in texts])
    for i, j in np.argwhere(left & (out < 0) & (np.maximum(sizes, lengths) >= FAR_LONGER * np.minimum(sizes, lengths))).tolist():
        short, long = sorted((patterns[i], texts[j]), key=len)
        out[i, j] = len(long) - len(short) if _holds(long, short) else -1
    left &= out < 0
    wide = np.array([j for j, t in enumerate(texts) if len(t) >= 256], np.int64)
    start = 0
    while start < len(order):
        lo = len(patterns[order[start]])
        stop = start + 1
        while stop < len(order) and stop - start < BAND_GROUP and len(patterns[order[stop]]) <= lo + lo // 4 + 64:
            stop += 1
        group = order[start:stop]
        cells = np.ix_(group, wide)
        if left[cells].sum() >= BAND_FEW:
            some = group[left[cells].any(axis=1)]
            cells = np.ix_(some, wide)
            found = _banded([patterns[i] for i in some], [texts[j] for j in wide], left[cells])
            out[cells] = np.where(found < 0, out[cells], found)
            left[cells] &= found < 0
        for j, text in enumerate(texts):
            rest = group[left[group, j]]
            for at in range(0, len(rest), MAX_LANES):
                some = rest[at:at + MAX_LANES]
                out[some, j] = _packed_pass([patterns[i] for i in some], text)
        start = stop
    return out


def unit_distances(patterns: Sequence[str], text: str) -> np.ndarray:
    """Levenshtein distance (characters, unit costs) of each pattern to ``text``."""
    return _distances(patterns, [text])[:, 0]


def distance_matrix(samples: Sequence[str | None], refs: Sequence[str]) -> list[list[int] | None]:
    """Distances of every sample to every reference, one list per sample.

    Equal samples in the batch are scored once; a null sample gives null.
    """
    slot: dict[str, int] = {}
    distinct: list[str] = []
    for s in samples:
        if s is not None and s not in slot:
            slot[s] = len(distinct)
            distinct.append(s)
    rows = _distances(distinct, refs).tolist()
    return [None if s is None else rows[slot[s]] for s in samples]


def pairwise_distances(left: Sequence[str | None], right: Sequence[str | None]) -> list[int | None]:
    """Distance of each (left[i], right[i]) pair; null when either side is null.

    The side with fewer distinct values is taken a few values at a time, so a
    batch from a join against a small panel is compared in one go.
    """
    out: list[int | None] = [None] * len(left)
    pairs = [i for i, (a, b) in enumerate(zip(left, right, strict=True)) if a is not None and b is not None]
    few, many = sorted(([side[i] for i in pairs] for side in (left, right)), key=lambda side: len(set(side)))
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(few):
        groups.setdefault(text, []).append(k)
    texts = list(groups)
    for start in range(0, len(texts), PAIR_TEXTS):
        some = texts[start:start + PAIR_TEXTS]
        slot: dict[str, int] = {}
        cells = [(slot.setdefault(many[k], len(slot)), j, k) for j, text in enumerate(some) for k in groups[text]]
        wanted = np.zeros((len(slot), len(some)), bool)
        row, col, at = (list(c) for c in zip(*cells, strict=True))
        wanted[row, col] = True
        for k, d in zip(at, _distances(list(slot), some, wanted)[row, col].tolist(), strict=True):
            out[pairs[k]] = d
    return out


def _band_costs(patterns: Sequence[str], text: str, ins: int, dele: int, sub: int, band: int) -> np.ndarray:
    """Least cost of turning ``text`` into each pattern by ways that stay within ``band`` of the main diagonal.

    The matrix is filled one text character at a time for all patterns at
    once; the in-row insertion chain is a running minimum
    (``cur[j] = min_k cur[k] + ins * (j - k)``).
    """
    n, width = len(text), 2 * band + 1
    longest = max(map(len, patterns))
    codes = np.zeros((len(patterns), band + 1 + max(longest, n + band) + 1), np.uint32)
    codes[:, band + 1:band + 1 + longest] = _codes(patterns, max(longest, 1))[:, :longest]
    never = np.int64(1) << 40
    column, steps = np.arange(width) - band, np.arange(width, dtype=np.int64) * ins
    prev = np.broadcast_to(np.where(column >= 0, column * ins, never), (len(patterns), width)).copy()
    for i, c in enumerate(text, 1):
        cur = prev + np.where(codes[:, i:i + width] == ord(c), 0, sub)
        np.minimum(cur[:, :-1], prev[:, 1:] + dele, out=cur[:, :-1])
        if i <= band:  # the columns before a pattern's first character
            cur[:, :band - i] = never
            cur[:, band - i] = i * dele
        cur -= steps
        np.minimum.accumulate(cur, axis=1, out=cur)
        cur += steps
        prev = cur
    return prev[np.arange(len(patterns)), np.array([len(p) for p in patterns]) - n + band]


def weighted_distances(patterns: Sequence[str], text: str, ins: int, dele: int, sub: int,
                       max_lanes: int = 64, band: int = 32) -> np.ndarray:
    """Least cost of edits turning ``text`` into each pattern.

    Inserting a character costs ``ins``, deleting one ``dele`` and
    substituting one ``sub``.  Only a band around the main diagonal is looked
    at.  A way that leaves it takes so many insertions and deletions that a
    cost below theirs is the least; where it isn't, the band doubles.
    """
    out = np.zeros(len(patterns), dtype=np.int64)
    order = sorted(range(len(patterns)), key=lambda i: len(patterns[i]) - len(text))
    for start in range(0, len(order), max_lanes):
        left, wide = np.array(order[start:start + max_lanes]), band
        while len(left):
            longer = np.array([len(patterns[i]) - len(text) for i in left])
            wide = max(wide, int(np.abs(longer).max()) + 1)
            cost = _band_costs([patterns[i] for i in left], text, ins, dele, sub, wide)
            out[left] = cost
            above = (wide + 1) * ins + (wide + 1 - longer) * dele
            below = (wide + 1) * dele + (wide + 1 + longer) * ins
            left, wide = left[cost > np.minimum(above, below)], 2 * wide
    return out


def weighted_matrix(samples: Sequence[str | None], refs: Sequence[str], ins: int, dele: int,
                    sub: int) -> list[list[int] | None]:
    """Weighted cost from every reference to every sample, one list per sample."""
    slot: dict[str, int] = {}
    distinct: list[str] = []
    for s in samples:
        if s is not None and s not in slot:
            slot[s] = len(distinct)
            distinct.append(s)
    if ins == dele == sub:
        cols = _distances(distinct, refs) * ins
    else:
        cols = np.zeros((len(distinct), len(refs)), dtype=np.int64)
        for j, ref in enumerate(refs if distinct else []):
            cols[:, j] = weighted_distances(distinct, ref, ins, dele, sub)
    rows = cols.tolist()
    return [None if s is None else rows[slot[s]] for s in samples]


# q-grams of length 4 over a 4-bit letter code give exact 16-bit profile keys.
QGRAM = 4


def _qgram_keys(seq: str) -> np.ndarray:
    codes = np.frombuffer(seq.encode("utf-32-le"), dtype=np.uint32) & 0xF
    if len(codes) < QGRAM:
        return np.zeros(0, dtype=np.int64)
    keys = np.zeros(len(codes) - QGRAM + 1, dtype=np.int64)
    for j in range(QGRAM):
        keys = (keys << 4) | codes[j: len(codes) - QGRAM + 1 + j]
    return keys


@lru_cache(maxsize=4096)
def _distances_from(refs: tuple[str, ...], j: int) -> np.ndarray:
    """Distance of member ``j`` to every member."""
    return unit_distances(refs, refs[j])


@lru_cache(maxsize=4)
def _profiles(refs: tuple[str, ...]) -> np.ndarray:
    """How often each q-gram occurs in each member."""
    return np.stack([np.bincount(_qgram_keys(r), minlength=1 << (4 * QGRAM)) for r in refs])


def best_match(samples: Sequence[str | None], refs: Sequence[str], slack: float = 0.0) -> list[tuple[int, int] | None]:
    """(member index, exact distance) of the best member per sample: least percent difference, then first in ``refs``.

    Few members are aligned.  Bounds rule out the others, from below:

    * each edit changes at most ``QGRAM`` q-grams on each side, so two q-gram
      profiles bound the distance; the nearest by profile is aligned first.
      Letters are compared by their low four bits there, which can only merge
      q-grams, so the bound stays a lower one;
    * the distance ``d`` to that member and its own distance ``e`` to another
      put the other at least ``|d - e|`` away.

    With ``slack``, a member may also be one within that many percent of the
    best, which needs fewer alignments still.  A sample equal to a member gets
    it, and a null sample or an empty ``refs`` gives null.
    """
    refs, out = tuple(refs), [None] * len(samples)
    if not refs:
        return out
    slot: dict[str, int] = {}
    for s in samples:
        if s is not None:
            slot.setdefault(s, len(slot))
    distinct = list(slot)
    counts, totals = _profiles(refs), np.array([max(0, len(r) - QGRAM + 1) for r in refs])
    ref_lengths, lengths = np.array([len(r) for r in refs]), np.array([len(s) for s in distinct], np.int64)
    longer = np.maximum(np.maximum(lengths[:, None], ref_lengths), 1)
    low = np.abs(lengths[:, None] - ref_lengths)
    exact, nearest = {r: j for j, r in reversed(list(enumerate(refs)))}, np.zeros(len(distinct), np.int64)
    for i, s in enumerate(distinct):
        keys, n = np.unique(_qgram_keys(s), return_counts=True)
        apart = n.sum() + totals - 2 * np.minimum(counts[:, keys], n).sum(axis=1)
        low[i] = np.maximum(low[i], -(-apart // (2 * QGRAM)))
        nearest[i] = exact.get(s, apart.argmin())

    def align(j: int, rows: np.ndarray) -> np.ndarray:
        return unit_distances([distinct[i] for i in rows], refs[j])

    best, distance = nearest.copy(), np.zeros(len(distinct), np.int64)
    known = np.array([s in exact for s in distinct], bool)
    for j in np.unique(nearest[~known]).tolist():
        rows = np.flatnonzero((nearest == j) & ~known)
        distance[rows] = align(j, rows)
        if len(rows) > 1:
            low[rows] = np.maximum(low[rows], np.abs(distance[rows, None] - _distances_from(refs, j)))
    pct = 100.0 * distance / longer[np.arange(len(distinct)), best]
    bound = 100.0 * low / longer
    # Those most likely to win come first, since what they achieve rules out others.
    for j in np.argsort(bound.sum(axis=0), kind="stable").tolist():
        open_ = (bound[:, j] < pct - slack) | ((bound[:, j] == pct) & (j < best) & (slack == 0))
        rows = np.flatnonzero(open_ & ~known & (nearest != j))
        if len(rows):
            found = align(j, rows)
            p = 100.0 * found / longer[rows, j]
            wins = (p < pct[rows]) | ((p == pct[rows]) & (j < best[rows]))
            rows, found, p = rows[wins], found[wins], p[wins]
            best[rows], distance[rows], pct[rows] = j, found, p
    pairs = list(zip(best.tolist(), distance.tolist(), strict=True))
    return [None if s is None else pairs[slot[s]] for s in samples]


def _piece_bounds(texts: Sequence[str], refs: tuple[str, ...]) -> np.ndarray:
    """Least possible distance of each text to each member, one row per text.

    Texts are cut into pieces of ``PART_GRAM`` characters.  Each piece that a
    member lacks takes an edit of its own, and so does each character that it lacks.
    """
    known, counts = _part_grams(refs)
    has = np.ascontiguousarray(counts.T > 0).view(np.uint8)
    letters = [set(r) for r in refs]
    usual = set.intersection(*letters)
    low = np.zeros((len(texts), len(refs)), np.int64)
    for i, text in enumerate(texts):
        odd = {c: text.count(c) for c in set(text) - usual}
        for c, n in odd.items():
            low[i] += n * np.array([c not in own for own in letters])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cuts = np.flatnonzero(np.isin(codes, [ord(c) for c in odd])) if odd else np.zeros(0, np.int64)
        begin, end = np.append(0, cuts + 1), np.append(cuts, len(text))
        long = end - begin >= PART_GRAM
        starts = [np.arange(b, e - PART_GRAM + 1, PART_GRAM) for b, e in zip(begin[long].tolist(), end[long].tolist(), strict=True)]
        if starts:
            keys = _part_keys(text)[np.concatenate(starts)]
            at = np.searchsorted(known, keys)
            at = at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == keys)] if len(known) else at[:0]
            low[i] += len(keys) - has[at].sum(axis=0, dtype=np.int64)
    return low


def best_of_many(samples: Sequence[str | None], refs: Sequence[str]) -> list[tuple[int, int] | None]:
    """As :func:`best_match`, for many members that are much alike.

    Members are aligned in the order of what they must differ by at least,
    until no other can be better.
    """
    refs = tuple(refs)
    distinct = list(dict.fromkeys(s for s in samples if s is not None))
    if not refs or not distinct:
        return [None] * len(samples)
    lengths, ref_lengths = np.array([len(s) for s in distinct]), np.array([len(r) for r in refs])
    longer = np.maximum(np.maximum(lengths[:, None], ref_lengths), 1)
    bound = 100.0 * np.maximum(_piece_bounds(distinct, refs), np.abs(lengths[:, None] - ref_lengths)) / longer
    order = np.argsort(bound, axis=1, kind="stable")
    best, distance, pct = np.full(len(distinct), len(refs)), np.zeros(len(distinct), np.int64), np.full(len(distinct), np.inf)
    start, size, rows = 0, 1, np.arange(len(distinct))
    while start < len(refs) and len(rows):
        some = order[rows, start:start + size]
        low = np.take_along_axis(bound[rows], some, axis=1)
        may_win = (low < pct[rows, None]) | ((low == pct[rows, None]) & (some < best[rows, None]))
        wanted = np.zeros((len(rows), len(refs)), bool)
        np.put_along_axis(wanted, some, may_win, axis=1)
        columns = np.flatnonzero(wanted.any(axis=0))
        if len(columns):
            found = _distances([distinct[i] for i in rows], [refs[j] for j in columns], wanted[:, columns])
            share = np.where(found < 0, np.inf, 100.0 * found / longer[np.ix_(rows, columns)])
            first = share.argmin(axis=1)  # of equal ones the first in ``refs``
            at = np.arange(len(rows))
            p, j = share[at, first], columns[first]
            wins = (p < pct[rows]) | ((p == pct[rows]) & (j < best[rows]))
            best[rows[wins]], distance[rows[wins]], pct[rows[wins]] = j[wins], found[at, first][wins], p[wins]
        start, size = start + size, BEST_ROUND
        if start < len(refs):  # later members differ by no less
            rows = rows[bound[rows, order[rows, start]] <= pct[rows]]
    pairs = dict(zip(distinct, zip(best.tolist(), distance.tolist(), strict=True), strict=True))
    return [None if s is None else pairs[s] for s in samples]
