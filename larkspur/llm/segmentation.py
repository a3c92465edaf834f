"""Encode texts as several different random segmentations, and decode them.

Models trained on varied segmentations of a text learn more robust subwords. A
segmentation is a path through the lattice of all vocabulary pieces of a text, and is
drawn with the probability of its path. No piece spans two words, so a text's lattice is
a chain of word lattices, and each distinct word's lattice is built once for many texts.

Distinct samples come from a best-first search with perturbed scores (the Gumbel top-k
trick). Every set of paths has a random score whose maximum over the set is known in
advance. The search takes the best set, samples the path that attains its score, and
splits the rest of the set by the last word at which a path differs. Randomness depends
only on a row's key, a path's number and the place in the text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.pieces import distinct_pieces, in_portions
from larkspur.sources import read_table

SAMPLES = 2
SPACE = "▁"
BASE, STEP, MIX = (np.uint64(n) for n in (0x100000001B3, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))
SLOT_BITS = 18
PORTION = 400_000
NO_OTHER = 1e-9
SHARPNESS = 0.3


def read_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The SentencePiece model, read where the job starts; tasks get it with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mixed(*parts: np.ndarray | int, h: np.ndarray | None = None) -> np.ndarray:
    """Hashes of all parts; ``h`` continues from the hashes of parts before them."""
    h = np.zeros(1, "uint64") if h is None else h
    for part in parts:
        h = (h ^ np.asarray(part).astype("uint64")) * MIX
        h += STEP
        h ^= h >> np.uint64(29)
        h *= STEP
        h ^= h >> np.uint64(32)
    return h


def uniform(*parts: np.ndarray | int, h: np.ndarray | None = None) -> np.ndarray:
    """Numbers in (0, 1) that depend on all parts and nothing else."""
    h = mixed(*parts, h=h)
    return ((h >> np.uint64(11)).astype("float64") + 0.5) / 2 ** 53


class Vocabulary:
    """Pieces by hash, each with a score: the log of its weight.

    BPE models keep the order in which pieces were merged instead of probabilities, so
    weights follow Zipf's law, flattened so that rarer segmentations get their turn.
    """

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(own)) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))
                 and SPACE not in own.id_to_piece(i)[1:]]
        self.first_byte = own.piece_to_id("<0x00>")
        rank = np.argsort(np.argsort([-own.get_score(i) for i in plain], kind="stable"))
        weight = 1 / (rank + 2.0)
        found: dict[int, tuple[int, float]] = {}
        for i, p in zip(plain, SHARPNESS * np.log(weight / weight.sum())):
            h = 0
            for n, c in enumerate(piece := own.id_to_piece(i), 1):
                h = (h * int(BASE) + ord(c)) & (2 ** 64 - 1)
                if n < len(piece):
                    found.setdefault(h, (-1, 0.0))
            found[h] = (i, p)
        self.hashes = np.array(list(found), "uint64")
        self.hashes = self.hashes[np.argsort(self._slot(self.hashes), kind="stable")]
        self.ids = np.array([found[h][0] for h in self.hashes.tolist()])
        self.scores = np.array([found[h][1] for h in self.hashes.tolist()])
        self.byte_score = float(self.scores.min())
        in_slot = np.bincount(self._slot(self.hashes), minlength=2 ** SLOT_BITS)
        self.slots, self.fullest = np.r_[0, np.cumsum(in_slot)].astype("int32"), int(in_slot.max())

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * MIX) >> np.uint64(64 - SLOT_BITS)).astype("int64")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is in the vocabulary, and whether it is there at all."""
        slot = self._slot(hashes)
        at, end = self.slots[slot], self.slots[slot + 1]
        found = np.zeros(len(hashes), "int64")
        there = np.zeros(len(hashes), bool)
        open_ = np.flatnonzero(at < end)
        for step in range(self.fullest):
            place = at[open_] + step
            hit = self.hashes[place] == hashes[open_]
            found[open_[hit]], there[open_[hit]] = place[hit], True
            open_ = open_[~hit & (place + 1 < end[open_])]
            if not len(open_):
                break
        return found, there


class Lattices:
    """The lattices of distinct words, one after the other.

    Each character is a node's last one; ``begin`` and ``ids`` list the pieces that end
    there, from ``ends`` of the node before it, and ``upto`` sums their probabilities over
    all nodes, so that one search in it draws a piece for many nodes at once.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "uint32").astype("uint64")
        sizes = np.fromiter(map(len, words), "int64", len(words))
        self.last = np.cumsum(sizes)
        self.first = self.last - sizes
        limit, start = np.repeat(self.last, sizes), np.arange(len(chars))
        h, size, edges = np.zeros(len(chars), "uint64"), 0, []
        while len(start):
            h, size = h * BASE + chars[start + size], size + 1
            at, on = vocabulary.find(h)
            piece = on & (vocabulary.ids[at] >= 0)
            edges.append((start[piece], start[piece] + size, vocabulary.ids[at[piece]], vocabulary.scores[at[piece]]))
            if size == 1 and not piece.all():
                unknown = start[~piece]
                n_bytes = 1 + sum((chars[unknown] >= low).astype(int) for low in (0x80, 0x800, 0x10000))
                edges.append((unknown, unknown + 1, -1 - chars[unknown].astype("int64"), n_bytes * vocabulary.byte_score))
            more = on & (start + size < limit[start])
            start, h = start[more], h[more]
        # No two pieces of one size end at the same node, so each finds its place without sorting.
        count = np.zeros(len(chars) + 1, "int64")
        for _, end, *_ in edges:
            count[end] += 1
        self.ends = np.cumsum(count)
        free = self.ends - count
        begin, ids, score = np.empty(self.ends[-1], "int64"), np.empty(self.ends[-1], "int64"), np.empty(self.ends[-1])
        for starts, end, own_ids, own_scores in reversed(edges):
            at = free[end]
            begin[at], ids[at], score[at] = starts, own_ids, own_scores
            free[end] += 1
        end = np.repeat(np.arange(len(chars) + 1), count)
        place = np.repeat(np.append(0, np.arange(1, len(chars) + 1) - np.repeat(self.first, sizes)), count)
        if place.max() < 2 ** 16:  # numpy sorts short integers much faster
            place = place.astype("uint16")
        by_place = np.argsort(place, kind="stable")
        place = place[by_place]
        total = np.zeros(len(chars) + 1)  # of all ways from a word's first character to here
        opens = np.zeros(len(chars) + 1, bool)
        opens[self.first] = True
        starts, scores, ends, first = begin[by_place], score[by_place], end[by_place], opens[begin]
        inner = ~first[by_place]
        for low, high in zip(*(np.searchsorted(place, np.arange(1, place[-1] + 1), side) for side in ("left", "right"))):
            ways, to = total[starts[low:high]] * inner[low:high] + scores[low:high], ends[low:high]
            heads = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            total[to[heads]] = np.logaddexp.reduceat(ways, heads)
        self.begin, self.ids = begin, ids
        self.share = np.where(first, 0.0, total[begin]) + score - np.repeat(total, count)
        self.before = np.append(0, np.cumsum(np.exp(self.share)))
        self.upto = self.before[1:]

    def sample(self, word: np.ndarray, *seed) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A segmentation for each entry of ``word``: its log probability, then all pieces
        as their entry, step (counted from the end) and edge."""
        node, log_p = self.last[word], np.zeros(len(word))
        open_, steps, step, hashes, first = np.arange(len(word)), [], 0, mixed(*seed), self.first[word]
        while len(open_):
            u = uniform(step, h=hashes[open_])
            low, high = self.ends[node[open_] - 1], self.ends[node[open_]] - 1
            below = self.before[low]
            edge = _first_reaching(self.upto, below + u * (self.upto[high] - below), low, high)
            steps.append((open_, np.full(len(open_), step), edge))
            log_p[open_] += self.share[edge]
            node[open_] = self.begin[edge]
            open_, step = open_[self.begin[edge] > first[open_]], step + 1
        return log_p, *(np.concatenate(part) for part in zip(*steps))

    def sample_other(self, word: int, banned: list[np.ndarray], draws: np.ndarray) -> tuple[np.ndarray, float]:
        """A segmentation of one word that is none of ``banned``, and its log probability.

        Walking back from the word's end, each piece's share is reduced by the banned
        paths that go on through it.
        """
        node, edges, log_p = self.last[word], [], 0.0
        left = [(path[::-1], float(np.exp(self.share[path].sum()))) for path in banned]
        while node > self.first[word]:
            low, high = self.ends[node - 1], self.ends[node]
            share = np.exp(self.share[low:high])
            free = share.copy()
            for path, p in left:
                free[path[len(edges)] - low] -= p
            upto = np.cumsum(np.maximum(free, 0))
            n = min(int(np.searchsorted(upto, draws[len(edges)] * upto[-1])), len(free) - 1)
            left = [(path, p / share[n]) for path, p in left if path[len(edges)] == low + n]
            edges.append(low + n)
            log_p += self.share[low + n]
            node = self.begin[low + n]
        return np.array(edges[::-1]), log_p


def _first_reaching(upto: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each value the first place from ``low`` to ``high`` where ``upto`` is not below it.

    The ranges are short, so halving all of them at once beats a search in the whole array.
    """
    low, high = low.copy(), high.copy()
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        under = upto[middle] < value
        low = np.where(under, np.minimum(middle + 1, high), low)
        high = np.where(under, high, middle)
    return low


def _later(log_p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the summed log probabilities of the words after it in its text."""
    upto = np.cumsum(log_p)
    return np.repeat(upto[bounds[1:] - 1], np.diff(bounds)) - upto


def _below(score: np.ndarray, top: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The largest perturbed score of a set with total log probability ``score``, given
    that it is less than ``top``."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.where(score > -np.inf, score - np.log(np.exp(score - top) - np.log(u)), -np.inf)


def sample_texts(vocabulary: Vocabulary, keys: np.ndarray, texts: list[str], samples: int) -> list[tuple]:
    """(text number, sample number, ids, log probability, log inclusion probability)."""
    filled = np.flatnonzero([len(text) > 0 for text in texts])
    found = [(n, 1, np.zeros(0, "int32"), 0.0, 0.0) for n, text in enumerate(texts) if not text]
    if not len(filled):
        return found
    # Every text gets a space in front. Words start at spaces, and at line breaks and after them.
    encoded = [f" {texts[n].replace(SPACE, ' ')}".encode() for n in filled]
    data = np.frombuffer(b"".join(encoded), "uint8")
    line = data == ord("\n")
    starts = np.append(line | (data == ord(" ")), True)
    starts[1:] |= line
    starts = np.flatnonzero(starts)
    words, word = distinct_pieces(data, starts)
    lattices = Lattices(vocabulary, words)
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, encoded)]))
    text = np.repeat(np.arange(len(filled)), np.diff(bounds))
    place = np.arange(len(word)) - bounds[text]
    seed = keys[filled].astype("int64").view("uint64")

    log_p, *pieces = lattices.sample(word, seed[text], 1, place)
    edges, count = _in_order(lattices, pieces, len(word))
    top = -np.log(-np.log(uniform(seed, 0)))
    paths = [(np.ones(len(filled), bool), log_p, edges, count, top)]
    # For each path found, the sets split off from it: their scores by the word that
    # differs, and what is no longer allowed there.
    sets = []
    taken, banned = np.full(len(filled), bounds[1:] - 1), [[] for _ in filled]
    gone = np.zeros(len(filled))
    exists = np.ones(len(filled), bool)
    for number in range(2, samples + 2):
        used = np.exp(log_p)
        used[taken] += gone
        rest = np.where(1 - used > NO_OTHER, np.log(np.maximum(1 - used, NO_OTHER)), -np.inf)
        rest[(np.arange(len(word)) > taken[text]) | ~exists[text]] = -np.inf
        scores = _below(_later(log_p, bounds) + rest, top[text], uniform(seed[text], 0, number, place))
        sets.append((scores, log_p, edges, count, taken, banned, gone))
        best = np.array([np.maximum.reduceat(s[0], bounds[:-1]) for s in sets])
        source, top = best.argmax(0), best.max(0)
        exists = top > -np.inf
        if number > samples:
            break
        new_p, *pieces = lattices.sample(word, seed[text], number, place)
        fresh, count = _in_order(lattices, pieces, len(word))
        fresh_ends, old_ends = np.r_[0, np.cumsum(count)], [np.r_[0, np.cumsum(s[3])] for s in sets]
        draws = mixed(seed, number, 1 << 40)
        at, banned_now, gone_now, parts = bounds[:-1].copy(), [[] for _ in filled], np.zeros(len(filled)), []
        for n in np.flatnonzero(exists):
            scores, p, old, old_count, was, ban, lost = sets[source[n]]
            ends, last = old_ends[source[n]], bounds[n + 1]
            at[n] = differs = bounds[n] + scores[bounds[n]:last].argmax()
            scores[differs] = -np.inf
            same = differs == was[n]
            banned_now[n] = [*(ban[n] if same else []), old[ends[differs]:ends[differs + 1]]]
            gone_now[n] = np.exp(p[differs]) + (lost[n] if same else 0)
            length = lattices.last[word[differs]] - lattices.first[word[differs]]
            other, new_p[differs] = lattices.sample_other(
                word[differs], banned_now[n], uniform(np.arange(length), h=draws[n]))
            parts += [fresh[fresh_ends[bounds[n]]:fresh_ends[differs]], other, old[ends[differs + 1]:ends[last]]]
            new_p[differs + 1:last] = p[differs + 1:last]
            count[differs], count[differs + 1:last] = len(other), old_count[differs + 1:last]
        count[~exists[text]] = 0
        edges = np.concatenate(parts) if parts else fresh[:0]
        log_p, taken, banned, gone = new_p, at, banned_now, gone_now
        paths.append((exists, log_p, edges, count, top))
    for number, (there, p, edges, count, _) in enumerate(paths, 1):
        ids, ends = _with_bytes(lattices.ids[edges], np.cumsum(np.append(0, count))[bounds], vocabulary.first_byte)
        sums = np.add.reduceat(p, bounds[:-1])
        with np.errstate(over="ignore", divide="ignore"):
            included = np.where(top > -np.inf, np.log(-np.expm1(-np.exp(sums - top))), 0.0)
        # A rare path's chance is its probability over the threshold's scale.
        included = np.where(np.isfinite(included), included, sums - top)
        found += [(filled[n], number, ids[ends[n]:ends[n + 1]], sums[n], included[n])
                  for n in np.flatnonzero(there)]
    return found


def _in_order(lattices: Lattices, pieces: list[np.ndarray], entries: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled edges in reading order, and how many each entry has."""
    entry, step, edge = pieces
    count = np.bincount(entry, minlength=entries)
    result = np.empty(len(edge), "int64")
    result[np.cumsum(count)[entry] - 1 - step] = edge
    return result, count


def _with_bytes(ids: np.ndarray, ends: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters outside the vocabulary as one piece for each of their bytes, and where texts end then."""
    unknown = np.flatnonzero(ids < 0)
    data = [chr(-1 - i).encode() for i in ids[unknown].tolist()]
    size = np.ones(len(ids), "int64")
    size[unknown] = [len(own) for own in data]
    whole = np.repeat(ids.astype("int32"), size)
    whole[whole < 0] = first_byte + np.frombuffer(b"".join(data), "uint8").astype("int32")
    return whole, np.cumsum(np.append(0, size))[ends]


@functools.cache
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def sample_encodings(df: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text",
                     samples: int = SAMPLES) -> DataFrame:
    """``key, sample, ids, log_probability, log_inclusion`` for each row's distinct samples.

    ``log_inclusion`` is the log of the chance that the segmentation is among the
    samples at all, given how good the first one left out was; weights by its inverse
    make sums over samples unbiased. A text with fewer segmentations gives fewer rows, a
    missing or empty text a single one without ids. Keys must be integers; rows with
    equal keys and texts get equal samples. A missing key stays missing and draws as 0 does.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in in_portions(batch["text"].to_pylist(), PORTION):
                own = batch.slice(start, len(texts))
                start += len(texts)
                keys, nameless = (own[name].to_numpy(zero_copy_only=False) for name in ("key", "nameless"))
                n, sample, ids, log_p, included = zip(*sample_texts(_vocabulary(model), keys, texts, samples))
                n, ends = np.array(n), np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys[n], mask=nameless[n]), "sample": pa.array(sample, "int32"),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, "int32"), np.concatenate(ids)),
                    "log_probability": pa.array(log_p, "float64"), "log_inclusion": pa.array(included, "float64")})

    number = F.col(key).cast("long")
    rows = df.select(F.coalesce(number, F.lit(0)).alias("key"), number.isNull().alias("nameless"),
                     F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "key long, sample int, ids array<int>, log_probability double, "
                                   "log_inclusion double").withColumnRenamed("key", key)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each array of ids. The mark for spaces itself comes back as a space."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pd.Series(own.decode([ids.tolist() for ids in batch]) if len(batch) else [], dtype="object")

    return decode(ids)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different segmentations of every document."""
    return sample_encodings(read_table(spark, data_dir, "documents"), read_model())
