"""Language-model scores from a hashed maximum-entropy model.

Every word counted in the training texts has its count as a weight.  All words
hang on a tree whose nodes have ``WIDTH`` branches: the most frequent words
have a leaf each, two steps from the root, and the others are dealt to leaves
four steps away and take their share of the leaf by count.  Each step is
predicted by a softmax over the counts below its branches and over hashed
features: the word before, the two words before, and the word before those
skipped.

Tokens are dealt into slices by the words before them.  A slice has weights of
its own, as many as its tokens call for, and one task learns and applies them;
so the model grows with the training texts while a task does not.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqmatch.llm.tables import lower_ascii, save

WIDTH = 32  # branches of a node
INNER_WORDS = WIDTH * (WIDTH - 2)  # words with a leaf of their own
LEAVES = 2 * WIDTH ** 3  # at most so many for all other words
FIRST_NODES = (0, 1, 1 + WIDTH, 1 + 3 * WIDTH)  # of each step from the root
NODES = FIRST_NODES[3] + LEAVES // WIDTH
HEAD_WORDS = 1 << 18  # at most so many words, with their counts, go to every task; the rest is joined
SLICE_TOKENS = 1 << 21
TOKENS_PER_ROW = 4  # of a slice's weight table
STEP_TOKENS = 8192
BLOCK_TOKENS = 1 << 19
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)  # odd multipliers that spread the hashed features
END = b""  # the token after a text's last word
LOG10 = float(np.log(10))
ONES = np.ones(WIDTH, np.float32)


def token_column(text: Column) -> Column:
    """Lower-cased words between ASCII white space, and the end token."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.array_append(words, F.lit(""))


def _step(slots: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Node and branch taken by each slot at a step; slots under ``INNER_WORDS`` have only steps 0 and 1."""
    leaf = slots - INNER_WORDS
    if step > 1:
        return FIRST_NODES[step] + (leaf >> 5 * (4 - step)), (leaf >> 5 * (3 - step)) % WIDTH
    # Neighbours in frequency are dealt to different classes.
    group = np.where(leaf < 0, slots % (WIDTH - 2), WIDTH - 2 + (leaf >> 15))
    if step == 0:
        return np.zeros_like(slots), group
    return 1 + group, np.where(leaf < 0, slots // (WIDTH - 2), (leaf >> 10) % WIDTH)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of count; all others are known by one of ``len(rest)`` codes after theirs.

    ``rest`` has the summed counts, and ``rest_words`` the number, of the
    other words of each code.
    """

    words: list[bytes]
    counts: np.ndarray
    rest: np.ndarray
    rest_words: np.ndarray
    n_tokens: int
    n_distinct: int

    def ids(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    def code(self, word: bytes, ids: dict[bytes, int]) -> int:
        at = ids.get(word)
        return len(self.words) + zlib.crc32(word) % len(self.rest) if at is None else at

    def slots(self) -> np.ndarray:
        """Place in the tree of every code."""
        ranks = np.arange(len(self.words))
        own = np.where(ranks < INNER_WORDS, ranks, INNER_WORDS + (ranks - INNER_WORDS) % len(self.rest))
        return np.append(own, INNER_WORDS + np.arange(len(self.rest))).astype(np.int32)

    def weights(self) -> np.ndarray:
        """Summed weights (count + 1) of every slot; each leaf of several words has one unseen word too."""
        total = np.zeros(INNER_WORDS + LEAVES)
        np.add.at(total, self.slots(), np.append(self.counts + 1, self.rest + self.rest_words + 1))
        return total


def leaf_count(n_distinct: int, n_head: int) -> int:
    """How many leaves the words without one of their own share."""
    return int(min(LEAVES, max(1, n_distinct - min(INNER_WORDS, n_head))))


def branch_logs(weights: np.ndarray) -> np.ndarray:
    """Log share that each branch has of the weights below its node."""
    total, slots = np.zeros((NODES, WIDTH)), np.arange(len(weights))
    for step in range(4):
        some = slots if step < 2 else slots[INNER_WORDS:]
        np.add.at(total, _step(some, step), weights[some])
    total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-30)
    return np.log(np.maximum(total, 1e-20)).astype(np.float32)


class ContextModel:
    """Softmax weights of one slice of the tokens."""

    def __init__(self, branches: np.ndarray, n_tokens: int, rate: float = 0.3):
        self.bits = max(12, int(n_tokens // TOKENS_PER_ROW).bit_length())
        self.branches, self.rate = branches, rate
        self.weights = np.zeros((1 << self.bits, WIDTH), np.float32)
        self.squares = np.full(1 << self.bits, 0.3, np.float32)  # keeps the first steps of a row short

    def _steps(self, slots: np.ndarray, before: np.ndarray, second: np.ndarray) -> Iterator[tuple]:
        """``(tokens, weight rows, scores, branch)`` of each step from the root."""
        mix = lambda a, k: (a.astype(np.uint64) * np.uint64(ODD[0]) + np.uint64(k)) * np.uint64(ODD[1])
        features = np.stack([mix(before, 1), mix(second, 2), mix(before.astype(np.int64) << 20 ^ second, 3)])
        some = np.arange(len(slots))
        for step in range(4):
            if step == 2:
                some = np.flatnonzero(slots >= INNER_WORDS)
                features = features[:, some]
            if len(some):
                node, branch = _step(slots[some], step)
                rows = (features + node.astype(np.uint64) * np.uint64(ODD[2])) * np.uint64(ODD[0])
                rows = (rows >> np.uint64(64 - self.bits)).astype(np.int32)
                scores = self.branches.take(node, axis=0)
                for row in rows:
                    scores += self.weights.take(row, axis=0)
                # Shares are at most 1, so only weights far beyond any use could leave this range, in which exp is safe.
                np.clip(scores, -80, 80, out=scores)
                yield some, rows, scores, branch

    def learn(self, slots: np.ndarray, before: np.ndarray, second: np.ndarray) -> None:
        for some, rows, slope, branch in self._steps(slots, before, second):
            np.exp(slope, out=slope)
            slope *= (-1 / (slope @ ONES))[:, None]
            slope[np.arange(len(some)), branch] += 1
            power = np.einsum("ij,ij->i", slope, slope) / WIDTH
            for row in rows:
                # One sort of row and place together is several times faster than a stable argsort.
                keys = np.sort(row.astype(np.int64) << 32 | np.arange(len(row)))
                order, ordered = keys & 0xFFFFFFFF, keys >> 32
                new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
                alone = new & np.append(new[1:], True)
                one, many = order[alone], order[~alone]
                self._add(row[one], slope.take(one, axis=0), power[one])
                if len(many):
                    first = np.flatnonzero(new[~alone])
                    sums = np.add.reduceat(slope.take(many, axis=0), first, axis=0)
                    self._add(row[many[first]], sums, np.einsum("ij,ij->i", sums, sums) / WIDTH)

    def _add(self, at: np.ndarray, sums: np.ndarray, power: np.ndarray) -> None:
        """One step for the rows ``at``, each named once; ``power`` is the mean square of its sums."""
        squares = self.squares[at] + power
        self.squares[at] = squares
        sums *= (self.rate / np.sqrt(squares))[:, None]
        self.weights[at] += sums

    def log_chance(self, slots: np.ndarray, before: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Log probability of each token's slot."""
        out = np.zeros(len(slots))
        for some, _, scores, branch in self._steps(slots, before, second):
            own = scores[np.arange(len(some)), branch]
            out[some] += own - np.log(np.exp(scores, out=scores) @ ONES)
        return out


def _token_blocks(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Whole texts in blocks of about ``BLOCK_TOKENS`` tokens: each text's first position, and the tokens."""
    words, starts = [], []
    for text in texts:
        starts.append(len(words))
        words += text.encode().lower().split()
        words.append(END)
        if len(words) >= BLOCK_TOKENS:
            yield np.array(starts), words
            words, starts = [], []
    if words:
        yield np.array(starts), words


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of 32-bit numbers, compressed byte by byte."""
    planes = np.stack(columns).astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpack(data: bytes, columns: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, columns * n * 4, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").reshape(columns, n)


def slice_of(before: np.ndarray, second: np.ndarray, block: int, hot: np.ndarray, n_slices: int) -> np.ndarray:
    """Slice of each token by the word before it; no slice gets all tokens after a very frequent word.

    Those are dealt by the second word before, and where that is very frequent
    too, by the block of texts.
    """
    often = hot[before]
    key = before.astype(np.uint64) * np.uint64(ODD[0])
    key += np.where(often, second + 1, 0).astype(np.uint64) * np.uint64(ODD[1])
    key += np.where(often & hot[second], block % (1 << 31) + 1, 0).astype(np.uint64) * np.uint64(ODD[2])
    key = (key ^ key >> np.uint64(32)) * np.uint64(ODD[1])
    return ((key >> np.uint64(33)) % np.uint64(n_slices)).astype(np.int32)


def context_scores(coded: DataFrame, vocabulary: Vocabulary, rounds: int = 1,
                   slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """``(entry, chance)``: summed log probability of the tree places of each row's tokens.

    ``coded`` has ``entry``, ``learn`` and the tokens' ``codes``.
    """
    context = coded.sparkSession.sparkContext
    n_slices = -(-max(1, vocabulary.n_tokens) // slice_tokens)
    hot = context.broadcast(np.append(vocabulary.counts, vocabulary.rest) > slice_tokens // 8)
    end = vocabulary.code(END, vocabulary.ids())
    slots, branches = context.broadcast(vocabulary.slots()), context.broadcast(branch_logs(vocabulary.weights()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, learn = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            texts = [np.frombuffer(data.as_buffer(), "<i4") for data in batch.column(2)]
            sizes = np.array([len(t) for t in texts])
            # Entries of one written part are close together, so that 32 bits tell them apart.
            blocks = (entries >> 33 << 20) + np.cumsum(sizes) // BLOCK_TOKENS
            for block in np.unique(blocks):
                own = np.flatnonzero(blocks == block)
                codes = np.concatenate([texts[i] for i in own])
                before = np.append(end, codes[:-1]).astype(np.int32)
                second = np.append(end, before[:-1]).astype(np.int32)
                second[np.cumsum(sizes[own]) - sizes[own]] = end
                base = int(entries[own[0]])
                text = np.repeat((entries[own] - base) * 2 + learn[own], sizes[own])
                dealt = slice_of(before, second, base, hot.value, n_slices)
                order = np.argsort(dealt, kind="stable")
                found, first = np.unique(dealt[order], return_index=True)
                parts = np.split(order, first[1:])
                yield pa.record_batch({
                    "slice": pa.array(found, pa.int32()), "base": pa.array([base] * len(parts), pa.int64()),
                    "n": pa.array([len(p) for p in parts], pa.int32()),
                    "tokens": pa.array([_pack([np.diff(text[p], prepend=0), codes[p], before[p], second[p]])
                                        for p in parts], pa.binary())})

    def learn_and_score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("base")
        sizes, bases = rows["n"].to_pylist(), rows["base"].to_pylist()
        model = ContextModel(branches.value, sum(sizes))

        def steps() -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
            for base, n, data in zip(bases, sizes, rows["tokens"], strict=True):
                text, codes, before, second = _unpack(data.as_buffer(), 4, n)
                text, places = np.cumsum(text), slots.value[codes]
                for at in range(0, n, STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    yield base, text[part], (places[part], before[part], second[part])

        for _ in range(rounds):
            for _, text, tokens in steps():
                known = text % 2 == 1
                if known.any():
                    model.learn(*[t[known] for t in tokens])
        found: dict[int, tuple[list, list]] = {}
        for base, text, tokens in steps():
            first = np.flatnonzero(np.diff(text, prepend=-1))
            entries, sums = found.setdefault(base, ([], []))
            entries.append(base + text[first].astype(np.int64) // 2)
            sums.append(np.add.reduceat(model.log_chance(*tokens), first))
        return pa.table({
            "base": pa.array(list(found), pa.int64()),
            "entries": pa.array([np.concatenate(e) for e, _ in found.values()], pa.list_(pa.int64())),
            "chances": pa.array([np.concatenate(c) for _, c in found.values()], pa.list_(pa.float64()))})

    def add_up(rows: pa.Table) -> pa.Table:
        """Sums of one block's texts; a block has no more parts of texts than tokens."""
        entries, chances = (rows[c].combine_chunks().flatten().to_numpy() for c in ("entries", "chances"))
        texts, at = np.unique(entries, return_inverse=True)
        return pa.table({"entry": texts, "chance": np.bincount(at, chances, len(texts))})

    dealt = coded.select("entry", "learn", "codes").mapInArrow(deal, "slice int, base long, n int, tokens binary")
    learnt = dealt.groupBy("slice").applyInArrow(
        learn_and_score, "base long, entries array<bigint>, chances array<double>")
    return learnt.groupBy("base").applyInArrow(add_up, "entry long, chance double")


def fit_vocabulary(counts: DataFrame, head_words: int = HEAD_WORDS) -> tuple[Vocabulary, int]:
    """The most frequent words of ``(word, n)`` rows, and the least count among them.

    Words of one count are taken together or not at all.
    """
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = counts.groupBy("n").agg(F.count("*").alias("words"))
    levels = levels.withColumn("upto", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = levels.where(F.col("upto") <= head_words).agg(F.min("n")).first()[0]
    least = n_tokens + 1 if least is None else least
    rows = counts.where(F.col("n") >= least).select(F.col("word").cast("binary"), "n").toPandas()
    rows = rows.assign(word=rows["word"].map(bytes)).sort_values(["n", "word"], ascending=[False, True])
    rest = np.zeros((2, leaf_count(n_distinct, len(rows))), np.int64)
    code = F.crc32(F.col("word").cast("binary")) % rest.shape[1]
    for at, n, words in counts.where(F.col("n") < least).groupBy(code).agg(F.sum("n"), F.count("*")).collect():
        rest[:, at] = n, words
    return Vocabulary(list(rows["word"]), rows["n"].to_numpy(np.int64), *rest, n_tokens, n_distinct), least


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                head_words: int = HEAD_WORDS, rounds: int = 1, keep: tuple[str, ...] = (),
                slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """Log10 probability of every whole text, by word counts alone and by the model.

    Learns from the rows where ``learn_from`` holds.  Returns id, ``keep``,
    ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (counts with one added) and ``score``.
    A null or empty text is its end token alone; repeated rows count and are
    scored each for itself.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    counts = save(docs.where(learn_from).select(F.explode(token_column(text)).alias("word"))
                  .groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    vocabulary, least = fit_vocabulary(counts, head_words)

    context = docs.sparkSession.sparkContext
    ids, n_head, n_rest = context.broadcast(vocabulary.ids()), len(vocabulary.words), len(vocabulary.rest)
    log_counts = np.log(np.append(vocabulary.counts, np.zeros(n_rest)) + 1.0)
    slots = vocabulary.slots()
    in_leaf = np.where(slots < INNER_WORDS, 0, log_counts - np.log(np.maximum(vocabulary.weights()[slots], 1)))
    logs = context.broadcast(np.stack([log_counts, in_leaf]))

    def sums_of(starts: np.ndarray, words: list[bytes]) -> pd.DataFrame:
        find = ids.value.get
        codes = np.array([find(w, -1) for w in words], "<i4")
        others = np.flatnonzero(codes < 0)
        codes[others] = [n_head + zlib.crc32(words[i]) % n_rest for i in others]
        ends = np.append(starts, len(words))
        cuts = np.searchsorted(others, ends)
        counted, shares = np.add.reduceat(logs.value[:, codes], starts, axis=1)
        return pd.DataFrame({
            "n_tokens": np.diff(ends), "n_known": np.add.reduceat((codes < n_head).astype(np.int64), starts),
            "counted": counted, "shares": shares,
            "rest": [[words[i] for i in others[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)],
            "codes": [codes[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]})

    fields = "n_tokens long, n_known long, counted double, shares double, rest array<binary>, codes binary"

    @F.pandas_udf(fields)
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [sums_of(*block) for block in _token_blocks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                columns=[field.split()[0] for field in fields.split(", ")])

    rows = docs.select(F.col(id_col), *keep, F.coalesce(learn_from, F.lit(False)).alias("_learn"), coded(text).alias("s"))
    rows = save(rows.select(F.struct(id_col, *keep).alias("row"), F.col("_learn").alias("learn"), "s.*",
                            F.monotonically_increasing_id().alias("entry")), "coded")
    # Words outside the vocabulary get their counts by a join; unseen ones add log(0 + 1).
    rare = (rows.select("entry", F.explode("rest").alias("word")).withColumn("word", F.col("word").cast("string"))
            .join(counts.where(F.col("n") < least), "word")
            .groupBy("entry").agg(F.sum(F.log(F.col("n") + 1.0)).alias("rare"), F.count("*").alias("n_rare")))
    rare_sum = F.coalesce("rare", F.lit(0.0))
    total = float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1))
    # Written down, so that a lost executor or a second use doesn't train the model again.
    chances = save(context_scores(rows, vocabulary, rounds, slice_tokens), "context-scores")
    return (rows.drop("codes", "rest").join(chances, "entry")
            .join(rare, "entry", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        ((F.col("counted") + rare_sum) / LOG10 - F.col("n_tokens") * total).alias("base_score"),
        ((F.col("chance") + F.col("shares") + rare_sum) / LOG10).alias("score")))
