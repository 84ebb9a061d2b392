"""Periodic runs: stretches of a text whose words repeat with a fixed period, such as looping output.

The words of a batch of documents form a suffix array with its inverse and the lengths of
common prefixes. Every place where neighbouring suffixes share d words splits an interval of
suffixes in two. For each suffix of the smaller part, the inverse array tells whether the
suffix d words further on, or d words back, lies in the other part. If so, the d words occur
twice in a row and a different word follows: the end of a run with period d. Rotating that
square to the left as far as the words agree gives the run's start.

A word that a document holds too rarely for a run ends every stretch, so only stretches of
frequent words enter the array. Documents never share a number for a word, which keeps copies
of a document apart.
"""

from __future__ import annotations

from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.texts import map_batches, raw, text_bytes, text_groups

LEAST_REPEATS = 4
LEAST_WORDS = 6

_SQUARES = 1 << 20  # suffixes of smaller parts looked at together


def prefix_ranks(tokens: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4, ... tokens, until every rank is unique.

    Positions with the same tokens share a rank, the first place they take in sorted order.
    """
    size = len(tokens)
    ranks = np.zeros(size, np.int64)
    levels, keys, equal, reach = [], tokens, np.arange(size), 0
    while len(equal):
        order = np.argsort(keys, kind="stable")
        equal, keys = equal[order], keys[order]
        old = ranks[equal]
        places = old + np.arange(len(equal)) - np.searchsorted(old, old)
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(heads, len(keys)))
        ranks = ranks.copy()
        ranks[equal] = np.repeat(places[heads], counts)
        levels.append(ranks)
        equal = equal[np.repeat(counts, counts) > 1]
        reach = max(1, 2 * reach)
        ahead = equal + reach
        following = np.where(ahead < size, ranks[np.minimum(ahead, size - 1)] + 1, 0)
        keys = ranks[equal] * (size + 1) + following
    return levels


def common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many tokens each suffix shares with the one before it in sorted order; -1 for the first."""
    before, after = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(levels) - 2, -1, -1):
        same = levels[level][before] == levels[level][after]
        before[same] += 1 << level
        after[same] += 1 << level
    return np.concatenate(([-1], after - suffixes[1:]))


def interval_bounds(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the interval begins and ends that each place splits, by its common prefix with the place before."""
    depths = shared.tolist()
    begins, ends = [0] * len(depths), [len(depths)] * len(depths)
    waiting = [0]
    for place in range(1, len(depths)):
        depth = depths[place]
        while depths[waiting[-1]] > depth:
            ends[waiting.pop()] = place
        begins[place] = waiting[-1]
        waiting.append(place)
    return np.array(begins), np.array(ends)


def _last_squares(suffixes: np.ndarray, places: np.ndarray, shared: np.ndarray, longest: int) -> np.ndarray:
    """Distinct (start, period) of the squares that no following token continues, up to a `longest` period."""
    begins, ends = interval_bounds(shared)
    splits = np.flatnonzero((shared > 0) & (shared <= longest))
    begins, ends, periods = begins[splits], ends[splits], shared[splits]
    left = splits - begins <= ends - splits
    first, sizes = np.where(left, begins, splits), np.where(left, splits - begins, ends - splits)
    low, high = np.where(left, splits, begins), np.where(left, ends, splits)
    found = [np.zeros((0, 2), np.int64)]
    for part in np.split(np.arange(len(splits)), np.flatnonzero(np.diff(np.cumsum(sizes) // _SQUARES)) + 1):
        own = np.repeat(part, sizes[part])
        within = np.arange(len(own)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        starts, period = suffixes[first[own] + within], periods[own]
        for other, square in ((starts + period, starts), (starts - period, starts - period)):
            inside = (other >= 0) & (other < len(places))
            place = places[np.where(inside, other, 0)]
            hit = inside & (place >= low[own]) & (place < high[own])
            found.append(np.stack((square[hit], period[hit]), axis=1))
    return np.unique(np.concatenate(found), axis=0)


def find_runs(tokens: np.ndarray, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in `tokens`, by start, then period.

    A run has its smallest period, at least `least_repeats` (2 or more) times in a row, and
    `least_words` tokens. Zeros are in no run; the last token is a zero.
    """
    breaks = np.flatnonzero(tokens == 0)
    lengths = np.diff(breaks, prepend=-1)  # of the stretches, each with the zero after it
    kept = np.flatnonzero(np.repeat(lengths > max(least_words, least_repeats), lengths))
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    column = tokens[kept]
    ends = column == 0
    column[ends] = tokens.max() + 1 + np.arange(ends.sum())
    levels = prefix_ranks(column)
    places = levels[-1]
    suffixes = np.argsort(places)
    squares = _last_squares(suffixes, places, common_prefixes(suffixes, levels), int(lengths.max()) // least_repeats)
    starts, periods = squares[:, 0].copy(), squares[:, 1]
    stops = starts + 2 * periods
    for level in range(len(levels) - 1, -1, -1):
        back = starts - (1 << level)
        inside = np.maximum(back, 0)
        same = (back >= 0) & (levels[level][inside] == levels[level][inside + periods])
        starts[same] = back[same]
    long = stops - starts >= np.maximum(least_words, least_repeats * periods)
    starts, stops, periods = starts[long], stops[long], periods[long]
    order = np.lexsort((periods, stops, starts))
    starts, stops, periods = starts[order], stops[order], periods[order]
    smallest = np.ones(len(order), bool)  # multiples of a period span the same stretch
    smallest[1:] = (np.diff(starts) != 0) | (np.diff(stops) != 0)
    runs = np.stack((kept[starts], stops - starts, periods), axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(documents: list[list[bytes]], least_repeats: int) -> np.ndarray:
    """Numbers for the words that their document holds often enough, zero for others and after each document."""
    tokens, used = array("q"), 1
    for own in documents:
        frequent = [word for word, count in Counter(own).items() if count >= least_repeats]
        numbers = dict(zip(frequent, range(used, used + len(frequent))))
        used += len(frequent)
        tokens.extend([numbers.get(word, 0) for word in own] if frequent else bytes(len(own)))
        tokens.append(0)
    return np.frombuffer(tokens, np.int64)


def _collapsed(own: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that a run only repeats, joined by single spaces."""
    if len(runs):
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        own = [own[at] for at in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
    return b" ".join(own)


def collapse_runs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_repeats: int = LEAST_REPEATS,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Per row of `docs`: `id_col`, its `runs`, and `text` with each run cut to its first period.

    Words are separated by white space and numbered from 0. A run has `start`, `length` and
    `period` in words; runs are sorted by start, then period, and may overlap. The words left
    are joined by single spaces. A missing or empty text has no words and ends up empty.
    Repeated rows and rows without an id are each answered.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its words at least twice")

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists, texts = [], []
        for group in text_groups(text_bytes(batch, "_text")):
            documents = [text.split() for text in group]
            begins = np.cumsum([0, *(len(own) + 1 for own in documents)])
            runs = find_runs(_numbered(documents, least_repeats), least_repeats, least_words) if documents else None
            for own, begin, end in zip(documents, begins, begins[1:]):
                mine = runs[slice(*np.searchsorted(runs[:, 0], (begin, end)))] - (begin, 0, 0)
                lists.append([dict(zip(("start", "length", "period"), run)) for run in mine.tolist()])
                texts.append(_collapsed(own, mine))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        columns = [batch.column(0), pa.array(lists, kind), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=[id_col, "runs", "text"])

    rows = docs.select(F.col(id_col), raw(text_col).alias("_text"))
    runs = F.array().cast("array<struct<start:long,length:long,period:long>>").alias("runs")
    return map_batches(rows, collapse, rows.select(id_col, runs, F.lit("").alias("text")).schema)


def document_runs(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
