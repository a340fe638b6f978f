"""Licences in texts, by a suffix automaton over the words of licence texts.

The automaton holds every run of words that occurs in any licence text. A text is read word by word; the automaton
always knows the longest run that ends at the current word and stands in a licence (the matching statistics). Runs
that cannot be made longer and have some length are chained if they follow each other in the text as in the
licence, with gaps where the text departs from it. A chain that covers most of a licence text is a find.

Short phrases that name a licence are in the same automaton and are found wherever all of their words stand in a row.

Only stretches in which every two neighbouring words also stand side by side in a licence are read this way; they are
found for whole blocks of texts at once, and no longer match can reach beyond them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import text
from encore.llm.licence_texts import LICENCE_TEXTS

# Phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words of a match that may become part of a chain, and words of the text between two matches of a chain.
MATCH_WORDS, GAP_WORDS = 4, 20
# Share of a licence text's words that a chain must cover.
COVERED = 0.75
_PLACES = "array<struct<label: string, low: bigint, high: bigint>>"
_SPANS = "array<struct<label: string, low: bigint, high: bigint, covered: double>>"


def hashed_words(texts: Sequence[str]) -> list[np.ndarray]:
    """The words of each text as the hashes that `text.words` gives them."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return [w for b in text.blocks([batch]) for w in np.split(*(lambda x: (x.hashes, x.bounds[1:-1]))(text.words(b, text.ALPHANUMERIC)))]


class State:
    """Runs of words with the same places in the licence texts: the longest one's length, and the next longest state."""

    __slots__ = ("after", "length", "link", "phrases", "places")

    def __init__(self, length: int, link: State | None, after: dict[int, State]):
        self.length, self.link, self.after = length, link, after
        self.places: set[tuple[int, int]] = set()  # text, and where the run ends in it
        self.phrases: list[tuple[int, int]] = []  # words and number of phrases that end each of these runs


class Automaton:
    """The suffix automaton of several texts, each a sequence of word hashes."""

    def __init__(self, texts: Sequence[Sequence[int]]):
        self.root = State(0, None, {})
        self.states = [self.root]
        for number, words in enumerate(texts):
            last = self.root
            for end, word in enumerate(words, 1):
                last = self._append(last, word)
                last.places.add((number, end))
        for state in sorted(self.states, key=lambda s: -s.length):
            if state.link:
                state.link.places |= state.places

    def _new(self, length: int, link: State | None, after: dict[int, State]) -> State:
        self.states.append(State(length, link, after))
        return self.states[-1]

    def _append(self, last: State, word: int) -> State:
        """The state of `last`'s text with one more word."""
        known = last.after.get(word)
        if known:
            return known if known.length == last.length + 1 else self._split(last, word, known)
        new = self._new(last.length + 1, self.root, {})
        at: State | None = last
        while at and word not in at.after:
            at.after[word] = new
            at = at.link
        if at:
            known = at.after[word]
            new.link = known if known.length == at.length + 1 else self._split(at, word, known)
        return new

    def _split(self, at: State, word: int, known: State) -> State:
        """Give the shorter runs of `known` a state of their own."""
        short = self._new(at.length + 1, known.link, dict(known.after))
        known.link = short
        while at and at.after.get(word) is known:
            at.after[word] = short
            at = at.link
        return short

    def read(self, words: Sequence[int]) -> Iterator[tuple[State, int]]:
        """After each word, the state and the length of the longest run that ends there."""
        state, length = self.root, 0
        for word in words:
            while word not in state.after and state.link:
                state = state.link
                length = state.length
            if word in state.after:
                state, length = state.after[word], length + 1
            yield state, length


class Match(NamedTuple):
    """A run of words in a text (from `low` up to `high`) that ends at word `end` of a licence text."""

    low: int
    high: int
    end: int


def chains(matches: Sequence[Match], gap: int) -> list[tuple[int, int, int]]:
    """Chains of one licence text's matches: first word, end, and licence words covered; the longest first, none overlapping.

    Matches come in order of their ends. In a chain both the text and the licence go forward, and up to
    `gap` words of the text lie between two matches.
    """
    covered, before = [], []
    first = 0
    for i, m in enumerate(matches):
        while matches[first].high < m.low - gap:
            first += 1
        size, best, link = m.high - m.low, m.high - m.low, -1
        for j in range(first, i):
            o = matches[j]
            # What overlaps the earlier match, in the text or in the licence, counts once.
            shared = max(0, o.high - m.low, o.end - (m.end - size))
            if o.high < m.high and o.end < m.end and shared < size and covered[j] + size - shared > best:
                best, link = covered[j] + size - shared, j
        covered.append(best)
        before.append(link)
    found: list[tuple[int, int, int]] = []
    used: set[int] = set()
    for i in sorted(range(len(matches)), key=lambda i: (-covered[i], matches[i].high)):
        parts, at = [], i
        while at >= 0 and at not in used:
            parts.append(at)
            at = before[at]
        used.update(parts)
        if at < 0:
            found.append((matches[parts[-1]].low, matches[i].high, covered[i]))
    return found


class Scanner:
    """Finds phrases and licence texts in blocks of texts."""

    def __init__(self, licences: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        labelled = [(label, x) for label, texts in licences.items() for x in texts]
        self.labels = [label for label, _ in labelled]
        self.phrase_labels = list(phrases.values())
        texts = [w.tolist() for w in hashed_words([x for _, x in labelled])]
        named = [w.tolist() for w in hashed_words(list(phrases))]
        if any(len(w) < 2 for w in named):
            raise ValueError("a phrase needs two words or more")
        self.sizes = [len(w) for w in texts]
        self.automaton = Automaton([*texts, *named])
        whole = {}
        for number, words in enumerate(named):
            *_, (state, _) = self.automaton.read(words)
            whole.setdefault(id(state), []).append((len(words), number))
        for state in sorted(self.automaton.states, key=lambda s: s.length):
            state.phrases = [*whole.get(id(state), []), *(state.link.phrases if state.link else [])]
        side_by_side = {(a, b) for words in (*texts, *named) for a, b in zip(words, words[1:], strict=False)}
        self.words = np.unique(np.array([w for words in (*texts, *named) for w in words], np.uint64))
        a, b = (np.array([p[i] for p in side_by_side], np.uint64) for i in (0, 1))
        self.pairs = np.unique(np.searchsorted(self.words, a) * len(self.words) + np.searchsorted(self.words, b))

    def stretches(self, found: text.Words) -> Iterator[tuple[int, int, int]]:
        """Text number, first word and end of every stretch whose neighbouring words also stand side by side in a licence."""
        at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        known = self.words[at] == found.hashes
        pair = at[:-1] * len(self.words) + at[1:]
        joined = known[:-1] & known[1:] & (self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair)
        inner = found.bounds[1:-1]
        joined[inner[(inner > 0) & (inner < len(at))] - 1] = False  # a text's last word and the next one's first
        change = np.diff(np.concatenate([[0], joined.astype(np.int8), [0]]))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + 1
        owner = np.searchsorted(found.bounds, starts, "right") - 1
        yield from zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True)

    def scan(self, block: text.Block) -> Iterator[tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int, float]]]]:
        """For each text: number of words, places of phrases, and spans of licence texts."""
        found = text.words(block, text.ALPHANUMERIC)
        places: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
        matches: dict[int, dict[int, list[Match]]] = defaultdict(lambda: defaultdict(list))
        for owner, low, high in self.stretches(found) if len(found.hashes) > 1 else ():
            low, high = low - int(found.bounds[owner]), high - int(found.bounds[owner])
            words = found.hashes[found.bounds[owner] + low : found.bounds[owner] + high].tolist()
            state, length = self.automaton.root, 0
            for end, (new, longer) in enumerate([*self.automaton.read(words), (state, 0)], low):
                if longer <= length and length >= MATCH_WORDS:  # the match before this word went no further
                    for number, at in state.places:
                        if number < len(self.sizes):
                            matches[owner][number].append(Match(end - length, end, at))
                state, length = new, longer
                for size, number in state.phrases:
                    if size <= length:
                        places[owner].append((self.phrase_labels[number], end + 1 - size, end + 1))
        for i, count in enumerate(np.diff(found.bounds).tolist()):
            spans = [
                (self.labels[number], low, high, min(1.0, covered / self.sizes[number]))
                for number, parts in matches.get(i, {}).items()
                for low, high, covered in chains(parts, GAP_WORDS)
                if covered >= COVERED * self.sizes[number]
            ]
            yield count, sorted(places.get(i, [])), sorted(spans)


def find_licences(
    docs: DataFrame,
    licences: Mapping[str, Sequence[str]] = LICENCE_TEXTS,
    phrases: Mapping[str, str] = PHRASES,
    *,
    key: str = "doc_id",
    column: str = "text",
) -> DataFrame:
    """One row per row of `docs`: the key, `n_words`, `named` and `spans`.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased, numbered from 0; `high` is the word after the last.
    `named` lists every place of a phrase with the phrase's label; `spans` lists stretches that hold most of a licence text, with
    its label and the share of its words that they cover.

    Null and empty texts have no words and no finds. Long texts are read whole. Repeated rows each get their result.
    An empty table gives an empty result. Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(licences, phrases)
        fields = ("label", "low", "high", "covered")
        for block in text.blocks(batches):
            counts, named, spans = zip(*scanner.scan(block), strict=True)
            kinds = [pa.struct(list(zip(fields, (pa.string(), pa.int64(), pa.int64(), pa.float64())[:n], strict=False))) for n in (3, 4)]
            lists = [pa.array([[dict(zip(fields, x, strict=False)) for x in row] for row in rows], pa.list_(kind))
                     for rows, kind in zip((named, spans), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([block.rows.column("key"), pa.array(counts, pa.int64()), *lists], ["key", "n_words", "named", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(column).alias("text"))
    return texts.mapInArrow(scan, f"key {kind}, n_words bigint, named {_PLACES}, spans {_SPANS}").withColumnRenamed("key", key)
