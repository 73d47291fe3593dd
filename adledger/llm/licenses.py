"""License detection by matching marked-up templates against tokenized text.

Each template is compiled into a word-level automaton in which optional regions can be skipped and variable
regions accept other words. A text matches only if it contains all required words exactly and in order. Spark
tokenizes the texts and prefilters them on required phrases, so only automata that could match a text are run on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    exists,
    least,
    lit,
    size,
    sort_array,
    when,
)

from adledger.llm.corpus import NORMALIZED_WORD_PATTERN, normalized_words, text_or_empty
from adledger.llm.license_templates import NAMES, NOTICES, Template

# A match of at least this many template words scores 1; shorter matches score proportionally less.
FULL_CONFIDENCE_WORDS = 8

_MARKUP_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = ""


class Automaton:
    """A nondeterministic finite automaton (NFA) over words. Transitions only go forward, from state 0 to the last.

    Every accepted text contains one of its `cues`: the longest required phrase, or set of alternative phrases.
    """

    def __init__(self, markup: str):
        self._edges: list[list[tuple[str, int]]] = [[]]
        self._skips: list[list[int]] = [[]]
        required_phrases, optional_stack = [], []
        for index, part in enumerate(_MARKUP_TAG.split(markup)):
            if index % 2 == 0:
                self._chain(self._last, _tokenize(part))
                if _tokenize(part) and not optional_stack:
                    required_phrases.append((" ".join(_tokenize(part)),))
            elif part == "beginOptional":
                optional_stack.append(self._last)
                self._meet([self._last])
            elif part == "endOptional" and optional_stack:
                self._meet([optional_stack.pop(), self._last])
            elif part.startswith("var;max="):
                start_state = self._last
                self._meet(
                    range(
                        start_state,
                        self._chain(
                            start_state, [_ANY_WORD] * int(part.partition("=")[2])
                        )
                        + 1,
                    )
                )
            elif part.startswith("var;match="):
                start_state, alternatives = self._last, [
                    _tokenize(phrase) for phrase in part.partition("=")[2].split("|")
                ]
                self._meet(
                    [self._chain(start_state, phrase) for phrase in alternatives]
                )
                if not optional_stack and all(alternatives):
                    required_phrases.append(
                        tuple(" ".join(phrase) for phrase in alternatives)
                    )
            else:
                raise ValueError(f"unknown or misplaced markup <<{part}>>")
        if optional_stack or not required_phrases:
            raise ValueError(
                "a template must close its optional regions and have a mandatory word"
            )
        self.cues: tuple[str, ...] = max(
            required_phrases, key=lambda phrases: min(map(len, phrases))
        )

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _new_state(self) -> int:
        self._edges.append([])
        self._skips.append([])
        return self._last

    def _chain(self, state: int, words: Sequence[str]) -> int:
        """Add a chain of word transitions from `state` and return its end state."""
        for word in words:
            self._edges[state].append((word, self._new_state()))
            state = self._last
        return state

    def _meet(self, states: Sequence[int]) -> None:
        """Add a new state with an epsilon transition from each of `states`."""
        merge_state = self._new_state()
        for state in states:
            self._skips[state].append(merge_state)

    def _enter(
        self, threads: dict[int, tuple[int, int]], state: int, thread: tuple[int, int]
    ) -> None:
        if state not in threads or thread > threads[state]:
            threads[state] = thread
            for next_state in self._skips[state]:
                self._enter(threads, next_state, thread)

    def search(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, n_matched)` wherever a match ends; `n_matched` counts the literal template words in it.

        Each state keeps only the thread with the highest `n_matched`, so run time is linear in the number of words.
        """
        initial_threads: dict[int, tuple[int, int]] = {}
        self._enter(initial_threads, 0, (0, 0))
        first_words = {
            word for state in initial_threads for word, _ in self._edges[state]
        }
        threads: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if word in first_words or _ANY_WORD in first_words:
                self._enter(threads, 0, (0, position))
            elif not threads:
                continue
            previous_threads, threads = threads, {}
            for state, (n_matched, start) in previous_threads.items():
                for expected, next_state in self._edges[state]:
                    if expected in (word, _ANY_WORD):
                        self._enter(
                            threads, next_state, (n_matched + (expected == word), start)
                        )
            if self._last in threads:
                n_matched, start = threads[self._last]
                yield start, position + 1, n_matched


def _tokenize(text: str) -> list[str]:
    return re.findall(NORMALIZED_WORD_PATTERN, text.encode().lower().decode())


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = (*NAMES, *NOTICES)
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, license `matches`, sorted distinct `labels` and a `score` from 0 to 1.

    A match is `(start, end, template, label, wording)`: the longest span from that start in word positions, the
    template's index and label, and the number of literal template words matched. The score increases with the
    largest `wording`. Null or empty text has no words, no matches and a score of 0.
    """
    automata = [Automaton(template.markup) for template in templates]
    tokenized = docs.select(
        "doc_id", normalized_words(text_or_empty(docs)).alias("words")
    )
    normalized = tokenized.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array_join("words", " ").alias("text"),
    )
    cues = sorted({cue for automaton in automata for cue in automaton.cues})
    has_cue = exists(
        lit(cues).cast("array<string>"), lambda cue: col("text").contains(cue)
    )
    with_matches = normalized.withColumn(
        "matches", _match_templates(when(has_cue, col("text")), templates, automata)
    )
    max_matched_words = coalesce(array_max("matches.wording"), lit(0))
    return with_matches.select(
        "doc_id",
        "n_words",
        "matches",
        sort_array(array_distinct("matches.label")).alias("labels"),
        least(max_matched_words / FULL_CONFIDENCE_WORDS, lit(1.0)).alias("score"),
    )


def _match_templates(
    normalized_text: Column, templates: Sequence[Template], automata: list[Automaton]
) -> Column:
    labels = [template.label for template in templates]
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "wording": pa.int32(),
    }

    def find_matches(text: str) -> list[tuple]:
        words, longest_matches = text.split(" "), {}
        for index, automaton in enumerate(automata):
            if any(cue in text for cue in automaton.cues):
                for start, end, n_matched in automaton.search(words):
                    longest_matches[index, start] = (
                        start,
                        end,
                        index,
                        labels[index],
                        n_matched,
                    )
        return sorted(longest_matches.values())

    @arrow_udf(
        "array<struct<start:long,end:long,template:int,label:string,wording:int>>"
    )
    def find_matches_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_matches(text.as_py()) if text.is_valid else [] for text in texts],
            pa.list_(pa.struct(fields)),
        )

    return find_matches_udf(normalized_text)
