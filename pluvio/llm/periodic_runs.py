"""Find stretches of words that repeat with a period, such as a looping phrase.

A run is a stretch of consecutive words in which words one period apart are
identical, that no neighbouring word extends, and that is long enough.  Words
are read in order.  An earlier occurrence at distance ``lag`` makes the match
length of diagonal ``lag`` grow by one; a diagonal that is not met again has
ended and is emitted at once if it is long enough.

Counting every earlier occurrence of every word would take quadratic time on
texts with frequent words, so an occurrence only counts together with the words
that follow it.  A run of period ``q`` has ``2 * q`` matches in a row.  For lags
up to 8 the next 8 words must agree, for lags up to 16 the next 16, and so on.
Within a run the nearest such occurrence is exactly one period back, so one per
step of this ladder is enough, no run is missed, and its period is the smallest.
Numpy finds these occurrences for all texts of a batch; few are left in texts
that do not loop.

Each text is worked on where it lies; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.minhash import slices
from pluvio.llm.words import mix, text_bytes, word_bounds, word_hashes

SHORTEST = 24
PERIODS = 3
_FIRST_STEP = 8
_COPIED_AT_ONCE = 1 << 18


def _occurrences(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per step of the ladder: word numbers, their lags, and the words that agree from there on."""
    span = 1
    grams = words
    at = np.arange(len(words))
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    while span < _FIRST_STEP:
        grams = mix(grams[:-span] * np.uint64(0x9FB21C651E98DF25) + grams[span:])
        span *= 2
    while True:
        at = at[at + span <= firsts[text[at] + 1]]
        # The text number is part of the key: occurrences in other texts do not count.
        keys = mix(grams[at] + text[at].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        later, earlier = at[order[1:][same]], at[order[:-1][same]]
        lags = later - earlier
        near = (lags <= span) & (lags > (span // 2 if span > _FIRST_STEP else 0))
        yield later[near], lags[near], span
        if not len(later) or len(grams) <= span:
            return
        at = np.unique(np.concatenate((later, earlier)))
        grams = mix(grams[:-span] * np.uint64(0x9FB21C651E98DF25) + grams[span:])
        span *= 2


def runs_of(words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, for the hashed words of many texts.

    ``firsts`` has the first word number of each text, then the number of all words.
    """
    found = []
    for at, lags, span in _occurrences(words, firsts):
        order = np.argsort(at)
        active: dict[int, tuple[int, int]] = {}
        for i, lag in zip(at[order].tolist(), lags[order].tolist()):
            begin, matches = active.get(lag, (i, 0))
            if begin + matches != i:
                _emit(found, begin, matches, lag, span)
                begin, matches = i, 0
            active[lag] = begin, matches + 1
        for lag, (begin, matches) in active.items():
            _emit(found, begin, matches, lag, span)
    return sorted(found)


def _emit(found: list[tuple[int, int, int]], begin: int, matches: int, lag: int, span: int) -> None:
    length = lag + matches + span - 1
    if length >= max(SHORTEST, PERIODS * lag):
        found.append((begin - lag, length, lag))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text and the text without their repeats.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0,
    ``length``, ``period``; by start, then period) and ``text``: all words that
    are not in a run after its first period, joined by one space.  A run has at
    least 24 words and three periods.  A null or empty text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                words, firsts = word_hashes(part)
                runs = np.array(runs_of(words, firsts), np.int64).reshape(-1, 3)
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
                np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(marks[:-1]) == 0
                of_text = np.searchsorted(firsts, runs[:, 0], side="right") - 1
                columns = [pa.array(c) for c in (runs[:, 0] - firsts[of_text], runs[:, 1], runs[:, 2])]
                ends = pa.array(np.searchsorted(runs[:, 0], firsts).astype(np.int32))
                listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(np.diff(firsts)), listed, _kept_words(part, stays)],
                    ["doc_id", "n_words", "runs", "text"],
                )
                done += len(part)

    run = "struct<start: long, length: long, period: long>"
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, n_words long, runs array<{run}>, text string")


def _kept_words(texts: pa.Array, stays: np.ndarray) -> pa.Array:
    """The chosen words of each text, joined by one space."""
    raw, ends = text_bytes(texts)
    starts, stops, firsts = word_bounds(raw, ends)
    raw = np.append(raw, np.uint8(32))
    # Each kept word is copied with the byte after it, which then becomes a space.
    starts, sizes = starts[stays], (stops - starts + 1)[stays]
    out_ends = np.concatenate(([0], np.cumsum(sizes)))
    data = np.empty(out_ends[-1], np.uint8)
    for at in range(0, len(starts), _COPIED_AT_ONCE):
        size, begin = sizes[at : at + _COPIED_AT_ONCE], out_ends[at]
        end = out_ends[at + len(size)]
        source = np.arange(begin, end) + np.repeat(starts[at : at + len(size)] - out_ends[at : at + len(size)], size)
        data[begin:end] = raw[source]
    data[out_ends[1:] - 1] = 32
    kept = np.concatenate(([0], np.cumsum(stays)))[firsts]
    borders = zip(out_ends[kept[:-1]].tolist(), out_ends[kept[1:]].tolist())
    return pa.array([data[a : max(a, b - 1)].tobytes().decode() for a, b in borders], pa.string())
