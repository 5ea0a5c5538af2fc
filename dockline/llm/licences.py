"""Find licence phrases and notices in whole texts with a suffix automaton.

All phrases and notices go into one generalised suffix automaton over words.
A text streams through it, which gives its matching statistics: at each word,
how many of the last words stand together somewhere in a notice, and where.
Matches that cannot be extended are chained into the span of a notice that they
cover, so a notice is also found with words changed or left out.

Only words that can be part of a match enter the automaton: a match of two or
more words consists of word pairs that occur in a notice, and all other words
would lead back to its start.
"""

from __future__ import annotations

from bisect import bisect, bisect_left
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.licence_texts import NOTICES, PHRASES
from dockline.llm.words import ALPHANUMERIC, words_of

#: Shortest match, in words, that can be part of a chain.
LONG_MATCH = 4
#: Words that a text may have, or lack, between two matches of a chain.
LARGEST_GAP = 12
#: Share of a notice that a chain must cover to give its label.
COVERED = 0.8


class Automaton:
    """A generalised suffix automaton: every run of tokens of every template leads to one state."""

    def __init__(self, templates: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for tokens in templates:
            last = 0
            for token in tokens:
                last = self._extend(last, token)
        #: For each state, the templates that hold its run, with the place after its first occurrence.
        self.places: list[dict[int, int]] = [{} for _ in self.next]
        for number, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self.next[state][token]
                self.places[state].setdefault(number, end)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.longest[s]):
            shorter = self.places[self.link[state]]
            for number, end in self.places[state].items():
                shorter[number] = min(end, shorter.get(number, end))

    def _state(self, longest: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, before: int, token: int) -> int:
        """The state for exactly the runs of ``before`` and one token more."""
        old = self.next[before][token]
        if self.longest[old] == self.longest[before] + 1:
            return old
        new = self._state(self.longest[before] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while before >= 0 and self.next[before].get(token) == old:
            self.next[before][token] = new
            before = self.link[before]
        return new

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def statistics(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """After each token, the state and length of the longest match that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            yield state, length


class Scanner:
    """Licence phrases and notices made ready for a scan; small enough to go with every task."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]) -> None:
        texts = [*phrases, *(text for _, text in notices)]
        (words,) = words_of(pa.array(texts), ALPHANUMERIC)
        self.vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        templates = [tokens[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.phrases = len(phrases)
        self.sizes = [len(template) for template in templates]
        self.automaton = Automaton(templates)
        size = len(self.vocabulary)
        self.pairs = np.zeros((size, size), dtype=bool)
        self.openings = np.zeros((size, size), dtype=bool)
        for number, template in enumerate(templates):
            self.pairs[template[:-1], template[1:]] = True
            if number < self.phrases:
                self.openings[template[0], template[1]] = True
        #: For each state, the phrases with which its run ends.
        self.endings: list[list[int]] = [[] for _ in self.automaton.next]
        for number in range(self.phrases):
            state = 0
            for token in templates[number]:
                state = self.automaton.next[state][token]
            self.endings[state].append(number)
        for state in sorted(range(1, len(self.endings)), key=lambda s: self.automaton.longest[s]):
            self.endings[state] = [*self.endings[state], *self.endings[self.automaton.link[state]]]

    def runs(self, hashes: np.ndarray, documents: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """The stretches of words that can hold a phrase or a long match: first word and tokens."""
        if len(hashes) < 2:
            return
        tokens = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[tokens] == hashes
        at = np.flatnonzero(known[:-1] & known[1:] & (documents[:-1] == documents[1:]))
        paired = np.zeros(len(hashes) + 1, dtype=bool)
        paired[at + 1] = self.pairs[tokens[at], tokens[at + 1]]
        edges = np.flatnonzero(paired[1:] != paired[:-1])
        opening = np.zeros(len(hashes) + 1, dtype=np.int64)
        opening[at + 1] = self.openings[tokens[at], tokens[at + 1]]
        opened = np.cumsum(opening)
        for start, stop in zip(edges[::2], edges[1::2], strict=True):
            if stop - start + 1 >= LONG_MATCH or opened[stop] > opened[start]:
                yield int(start), tokens[start : stop + 1].tolist()

    def scan(self, runs: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Places of phrases (start, phrase), and chains of notices (first word, last word, notice, covered share)."""
        found, matches = [], {}
        for first, tokens in runs:
            before = (0, 0)
            for at, (state, length) in enumerate([*self.automaton.statistics(tokens), (0, 0)], first):
                if length <= before[1] and before[1] >= LONG_MATCH:  # the match before cannot be extended
                    for number, end in self.automaton.places[before[0]].items():
                        matches.setdefault(number, []).append((at - before[1], end - before[1], before[1]))
                found += [(at - self.sizes[n] + 1, n) for n in self.endings[state] if self.sizes[n] <= length]
                before = (state, length)
        return found, [chain for number, own in matches.items() if number >= self.phrases for chain in self._chains(number, own)]

    def _chains(self, number: int, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chains of matches, in order in text and notice, that cover enough of the notice; of those that overlap, the one that covers most."""
        best: list[tuple[int, int, int, int]] = []  # covered, first word, end in text, end in notice; ends in text rise
        for start, place, length in matches:
            chain = (length, start, start + length, place + length)
            for covered, first, text_end, notice_end in best[bisect_left(best, start - LARGEST_GAP, key=itemgetter(2)) :]:
                new = length - max(0, text_end - start, notice_end - place)
                if new > 0 and start - text_end <= LARGEST_GAP and place - notice_end <= LARGEST_GAP and covered + new > chain[0]:
                    chain = (covered + new, first, start + length, place + length)
            best.append(chain)
        chosen: list[tuple[int, int, int]] = []  # first word, end in text, covered
        for covered, first, end, _ in sorted(best, key=lambda chain: (-chain[0], chain[1])):
            if covered < COVERED * self.sizes[number]:
                break
            at = bisect(chosen, (first, end, covered))
            if (at == 0 or chosen[at - 1][1] <= first) and (at == len(chosen) or end <= chosen[at][0]):
                chosen.insert(at, (first, end, covered))
        return [(first, end - 1, number, covered / self.sizes[number]) for first, end, covered in chosen]


def _scanned(scanner) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licences = scanner.value
        for batch in batches:
            out = {name: [] for name in ("n_words", "phrases", "notices")}
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                documents = words.documents()
                own: dict[int, list] = {}
                for start, tokens in licences.runs(words.hashes, documents):
                    own.setdefault(int(documents[start]), []).append((start - int(words.bounds[documents[start]]), tokens))
                for i, count in enumerate(np.diff(words.bounds)):
                    places, chains = licences.scan(own[i]) if i in own else ([], [])
                    out["n_words"].append(int(count))
                    out["phrases"].append([{"label": licences.labels[n], "word": at} for at, n in places])
                    out["notices"].append(
                        [{"label": licences.labels[n], "first_word": a, "last_word": b, "covered": c} for a, b, n, c in chains]
                    )
            phrase = pa.struct([("label", pa.string()), ("word", pa.int64())])
            notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(out["n_words"], pa.int64()), pa.array(out["phrases"], pa.list_(phrase)), pa.array(out["notices"], pa.list_(notice))],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return rows


def find_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan every text for licence phrases and for notices that it covers to at least 80 per cent.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (label
    and first word of every place) and ``notices`` (label, first and last word,
    covered share of every place).  Phrases must have two or more words.  Case and
    punctuation do not count; words count from 0.  Missing and empty texts have
    no words.  Repeated rows and rows without an id are scanned like all others.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(phrases, notices))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _scanned(scanner),
        f"doc_id {dict(docs.dtypes)[id_column]}, n_words long, phrases array<struct<label string, word long>>, "
        "notices array<struct<label string, first_word long, last_word long, covered double>>",
    )


def licence_summary(found: DataFrame) -> DataFrame:
    """One row per document: how often and where phrases stand, all labels, and the best covered share as a score."""

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    places = F.col("phrases.word")
    best = F.coalesce(F.array_max("notices.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )
