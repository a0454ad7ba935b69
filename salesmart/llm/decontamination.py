"""Removing training documents that repeat benchmark passages, found through suffix arrays.

Every task builds suffix arrays over its documents' words and binary-searches the start of each
suffix of each benchmark item in them. That yields every occurrence of the items' windows of a
fixed number of words. Where a document has any, whole suffixes are searched for the items' longest
verbatim matches with their places. Documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import materialize, merged_ranges

WINDOW_WORDS = 10
# Words in one suffix array; a longer document has an array of its own.
SHARD_WORDS = 1_000_000
# Characters of benchmark text held in memory at once; a larger benchmark is searched block by block.
BLOCK_CHARS = 64_000_000

RESULT_TYPE = ("struct<n_words: bigint, hits: array<struct<start: int, stop: int>>, "
               "matches: array<struct<item_id: string, words: int, start: int>>>")

# Word characters are 0-9, A-Z (as a-z), a-z and all non-ASCII ones; everything else separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class BenchmarkIndex:
    """A block of benchmark items as word numbers, and their distinct windows with the items that hold each.

    Items with equal words are one. An item of fewer words than a window, but not none, counts as
    one window of its own length.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts: dict[tuple[bytes, ...], list[str]] = {}
        for item_id, text in items:
            if words := tuple(text_words(text)):
                texts.setdefault(words, []).append(item_id)
        self.vocabulary: dict[bytes, int] = {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32) for words in texts]
        self.item_ids = [sorted(set(ids)) for ids in texts.values()]
        self.window = window
        words = np.concatenate([*self.items, np.zeros(window, np.int32)])
        begin = np.cumsum([0, *map(len, self.items)])
        counts = [max(len(x) - window, 0) + 1 for x in self.items]
        item = np.repeat(np.arange(len(self.items)), counts)
        start = np.concatenate([np.arange(b, b + c) for b, c in zip(begin, counts)] or [np.empty(0, np.int64)])
        size = np.minimum(window, begin[item + 1] - start)
        # Equal windows get equal numbers, one word deeper at a time.
        same = np.zeros(len(start), np.int64)
        for depth in range(window):
            word = np.where(size > depth, words[start + depth], 0)
            same = np.unique(same * (len(self.vocabulary) + 1) + word, return_inverse=True)[1]
        _, one = np.unique(same, return_index=True)
        self.size = size[one]
        self.words = np.where(np.arange(window) < self.size[:, None], words[start[one][:, None] + np.arange(window)], 0)
        pairs = np.unique(same * max(len(self.items), 1) + item)
        self.holder = pairs % max(len(self.items), 1)  # items by window
        self.holders = np.searchsorted(pairs // max(len(self.items), 1), np.arange(len(one) + 1))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of `words` that begin with a nonzero word, sorted by their first `depth` words.

    `words` ends in `depth` zeros. Only suffixes still tied are sorted again by their next words.
    """
    bits = max(int(words.max()).bit_length(), 1)
    step = min(62 // bits, depth)
    packed = np.zeros(len(words), np.int64)
    for j in range(step):
        packed[:len(words) - j] |= words[j:].astype(np.int64) << (bits * (step - 1 - j))
    order = np.flatnonzero(words)
    order = order[np.argsort(packed[order], kind="stable")]
    keys = packed[order]
    head = np.concatenate(([True], keys[1:] != keys[:-1])) if len(order) else np.empty(0, bool)
    rank = np.flatnonzero(head)[np.cumsum(head) - 1]  # a tied group has the place of its first member
    for done in range(step, depth, step):
        tied = np.concatenate(([False], rank[1:] == rank[:-1], [False]))
        places = np.flatnonzero(tied[1:] | tied[:-1])
        if not len(places):
            break
        starts, group = order[places], rank[places]
        keys = packed[np.minimum(starts + done, len(words) - 1)]
        resorted = np.lexsort((keys, group))
        order[places], keys = starts[resorted], keys[resorted]
        head = np.concatenate(([True], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])))
        rank[places] = places[head][np.cumsum(head) - 1]
    return order


def search(index: BenchmarkIndex, words: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search every distinct window, one word deeper at a time: the range of `suffixes` that start with it."""
    low, high = np.zeros(len(index.size), np.int64), np.full(len(index.size), len(suffixes), np.int64)
    live = np.arange(len(index.size))
    for depth in range(index.window if len(suffixes) else 0):
        live = live[(index.size[live] > depth) & (low[live] < high[live])]
        word = index.words[live, depth]
        bounds = []
        for upper in (False, True):
            lo, hi = low[live], high[live]
            while (open_ := lo < hi).any():
                middle = (lo + hi) // 2
                found = words[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth]
                right = open_ & (found <= word if upper else found < word)
                lo, hi = np.where(right, middle + 1, lo), np.where(open_ & ~right, middle, hi)
            bounds.append(lo)
        low[live], high[live] = bounds
    return low, high


def longest_matches(text: np.ndarray, items: list[np.ndarray]) -> list[tuple[int, int]]:
    """(words, first place in the text) of each item's longest verbatim match; each item has one.

    Text and items are ranked together by their first 1, 2, 4, ... words. Every item suffix is
    then searched among the sorted suffixes of the text, where its longest match is a neighbour.
    """
    # A number of its own before each item keeps matches within it.
    joined = np.concatenate([text, *[part for i, item in enumerate(items) for part in ([-1 - i], item)]])
    ranks, step = [np.unique(joined, return_inverse=True)[1] + 1], 1
    while step < max(map(len, items)):
        after = np.concatenate([ranks[-1][step:], np.zeros(step, np.int64)])
        ranks.append(np.unique(ranks[-1] * (len(joined) + 1) + after, return_inverse=True)[1] + 1)
        step *= 2
    begin = len(text) + 1 + np.cumsum([0, *(len(item) + 1 for item in items)])[:-1]
    asked = np.concatenate([np.arange(b, b + len(item)) for b, item in zip(begin, items)])
    heads = np.cumsum([0, *map(len, items)])[:-1]
    order = np.argsort(ranks[-1][:len(text)], kind="stable")
    near = np.searchsorted(ranks[-1][order], ranks[-1][asked])

    def shared(places: np.ndarray) -> np.ndarray:
        """How many words the suffixes at `places` have in common with those asked for."""
        n = np.zeros(len(asked), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            a, b = places + n, asked + n
            inside = b < len(joined)
            n += (inside & (ranks[k][a * inside] == ranks[k][b * inside])).astype(np.int64) << k
        return n

    length = np.maximum(shared(order[np.maximum(near - 1, 0)]), shared(order[np.minimum(near, len(order) - 1)]))
    best = np.maximum.reduceat(length, heads)
    longest = length == np.repeat(best, [len(item) for item in items])
    place = np.zeros(len(items), np.int64)
    for size in np.unique(best):
        k = int(size).bit_length() - 1

        def key(at: np.ndarray) -> np.ndarray:  # equal for equal runs of `size` words
            return ranks[k][at] * (len(joined) + 1) + ranks[k][at + size - (1 << k)]

        runs, first = np.unique(key(np.arange(len(text) - size + 1)), return_index=True)
        for i in np.flatnonzero(best == size):
            own = asked[heads[i]:heads[i] + len(items[i])][longest[heads[i]:heads[i] + len(items[i])]]
            place[i] = first[np.searchsorted(runs, key(own))].min()
    return list(zip(best.tolist(), place.tolist()))


def _shard_matches(index: BenchmarkIndex, numbers: list[np.ndarray]) -> Iterator[tuple[int, list, list]]:
    """(words, hit ranges, longest match per item) for every document of one shard."""
    # A zero after each document keeps a match from running into the next one.
    begin = np.cumsum([0, *(len(x) + 1 for x in numbers)])
    words = np.zeros(begin[-1] + index.window + 1, np.int32)
    for b, x in zip(begin, numbers):
        words[b:b + len(x)] = x
    suffixes = suffix_array(words, index.window)
    low, high = search(index, words, suffixes)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    places = suffixes[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
    ends = np.bincount(places, minlength=len(words) + 1) - np.bincount(places + index.size[window], minlength=len(words) + 1)
    hit = np.cumsum(ends) > 0
    pairs = np.unique((np.searchsorted(begin, places, side="right") - 1) * max(len(count), 1) + window)
    bounds = np.searchsorted(pairs // max(len(count), 1), np.arange(len(numbers) + 1))
    for d, (b, x) in enumerate(zip(begin, numbers)):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[b:b + len(x)], [False])).astype(np.int8)))
        found = pairs[bounds[d]:bounds[d + 1]] % max(len(count), 1)
        items = np.unique(np.concatenate([index.holder[index.holders[w]:index.holders[w + 1]] for w in found])) if len(found) else []
        matches = longest_matches(x, [index.items[i] for i in items]) if len(found) else []
        yield (len(x), [{"start": int(s), "stop": int(e)} for s, e in edges.reshape(-1, 2)],
               [{"item_id": name, "words": n, "start": s} for i, (n, s) in zip(items, matches) for name in index.item_ids[i]])


def _matches_udf(index: BenchmarkIndex, shard_words: int):
    @F.pandas_udf(RESULT_TYPE)
    def matches(texts: pd.Series) -> pd.DataFrame:
        rows, shard, size = [], [], 0
        for text in texts:
            shard.append(np.fromiter(map(index.vocabulary.get, found := text_words(text), [0] * len(found)),
                                     np.int32, len(found)))
            size += len(found)
            if size >= shard_words:
                rows += _shard_matches(index, shard)
                shard, size = [], 0
        rows += _shard_matches(index, shard)
        return pd.DataFrame(rows, columns=["n_words", "hits", "matches"])

    return matches.asNondeterministic()  # keeps Spark from running it once per use of its fields


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")) \
        .where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    for i in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).collect()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", result_col: str = "found",
                      shard_words: int = SHARD_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`documents` with a struct of what they share with the benchmark.

    n_words: the document's words; hits: ranges of words inside an occurrence of a benchmark
    window; matches: per item its longest verbatim match (words, and the first one's place).
    Null and empty texts have no words; items without an id or words match nothing; items sharing
    an id count once. Rows are never merged, so repeated documents each get their result. A
    benchmark above `block_chars` is searched in blocks, with one written pass over the documents
    for each, so memory stays bounded.
    """
    out = documents
    for i, items in enumerate(_blocks(benchmark, item_id_col, item_text_col, block_chars)):
        found = _matches_udf(BenchmarkIndex(items, window), shard_words)(F.col(text_col))
        if i == 0:
            out = out.withColumn(result_col, found)
            continue
        out = materialize(out, "benchmark").withColumn("_more", found)
        out = out.withColumn(result_col, F.struct(
            F.col(f"{result_col}.n_words").alias("n_words"), merged_ranges(f"concat({result_col}.hits, _more.hits)").alias("hits"),
            _longest(f"{result_col}.matches", "_more.matches").alias("matches"))).drop("_more")
    return out


def _longest(one: str, other: str) -> Column:
    """The matches of both lists, with the longest (then first) one of every item."""
    return F.expr(f"""filter(concat({one}, {other}), x -> not exists(concat({one}, {other}), y -> y.item_id = x.item_id
        and (y.words > x.words or y.words = x.words and y.start < x.start)))""")


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    items = F.array_distinct(F.expr("transform(found.matches, x -> x.item_id)"))
    hit = F.expr("aggregate(found.hits, 0L, (n, x) -> n + x.stop - x.start)")
    return (benchmark_matches(documents.select(id_col, options.get("text_col", "text")), benchmark, **options)
            .select(id_col, F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
                    F.array_sort(items).alias("items"), F.col("found.matches").alias("matches")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    return (benchmark_matches(documents, benchmark, result_col="_found", **options)
            .where("size(_found.hits) = 0").drop("_found"))
