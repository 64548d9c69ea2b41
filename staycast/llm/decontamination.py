"""Benchmark contamination detection using latent semantic retrieval.

Overlapping windows of each document are compared with benchmark passages by cosine similarity in a latent space
(``llm.latent``). The context around each candidate is then verified word by word. A candidate is a leak if:

- it contains ``copied_words`` consecutive words of the passage, or
- the longest common subsequence (LCS) covers at least ``close_share`` of the passage, or
- the LCS covers at least ``paraphrase_share`` of the passage and the item's answer appears nearby.

IDF-weighted coverage of the passage's distinct words must meet the same threshold as the LCS, so that frequent words
alone cannot trigger a match.

Short items contribute too little to a window's embedding, so they are found by exact match on all their words instead.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, size

from staycast.llm.arrays import (
    to_padded_blocks,
    lengths_to_offsets,
    segment_ids,
    splitmix64,
)
from staycast.llm.frames import digest, join_document_results, make_text_udf, union_all
from staycast.llm.latent import (
    EMBEDDED_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Vocabulary,
    fit_latent_space,
    deduplicate_terms,
)
from staycast.llm.text import Words
from staycast.operators.frames import aggregate, derive, project
from staycast.operators.ordered import add_running_totals
from staycast.runtime import materialize

# A benchmark passage must fit in a 64-bit mask, with one bit per word.
MAX_QUERY_WORDS = 64

_DOCUMENT_KEY = f"struct(doc_id, {digest('text')} AS text_digest)"
_TRAILING_WORDS = 4
_ANSWER_WINDOW = 128
_COSINE_BATCH_SIZE = 1 << 20
_CHECK_BATCH_SIZE = 1024
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_LEAKS_SCHEMA = """array<struct<
    item_id: bigint, word: bigint, cosine: double, subsequence_share: double, longest_run: int, answer_found: boolean
>>"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and batching settings for leak detection.

    An item with fewer than ``min_item_words`` words must match exactly, with its answer nearby if it has one.

    An item is skipped if it has no words, or if it has no answer and fewer than ``min_bare_words`` words, since it
    would match ordinary text by chance. For this check, each character of a script written without spaces counts as a
    word. A warning reports the number of skipped items.

    The benchmark is processed sequentially in batches of about ``lot_bytes`` of text, which bounds the data that is
    collected, broadcast and held in memory by a task.
    """

    rank: int = 192
    min_cosine: float = 0.45
    copied_words: int = 13
    close_share: float = 0.6
    paraphrase_share: float = 0.4
    min_item_words: int = 8
    lot_bytes: int = 2 << 20
    min_bare_words: int = 4


class TermMatcher:
    """Finds a term's positions in a passage with one table lookup per byte of the term id. Term 0 never matches."""

    def __init__(self, passages: np.ndarray):
        self.tables = np.zeros(
            (int(passages.max()).bit_length() // 8 + 1, len(passages) << 8), np.uint64
        )
        passage_idx, positions = np.nonzero(passages)
        for table, indices in zip(
            self.tables, self._cells(passage_idx, passages[passage_idx, positions])
        ):
            np.bitwise_or.at(
                table, indices, np.uint64(1) << positions.astype(np.uint64)
            )

    def masks(self, passage_idx: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return a bitmask for each context word, marking its positions in that context's passage."""
        return reduce(
            np.bitwise_and,
            map(np.take, self.tables, self._cells(passage_idx[:, None], contexts)),
        )

    def _cells(
        self, passage_idx: np.ndarray, terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        for _ in self.tables[1:]:
            yield passage_idx << 8 | terms & 255
            terms = terms >> 8
        yield passage_idx << 8 | np.minimum(terms, 255)


def lcs_lengths(masks: np.ndarray) -> np.ndarray:
    """Compute longest common subsequence lengths with the bit-vector algorithm of Crochemore et al. (2001)."""
    unmatched = np.full(len(masks), ~np.uint64(0))
    for mask in np.ascontiguousarray(masks.T):
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return np.bitwise_count(~unmatched)


def longest_common_run_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the length of the longest run of consecutive matching words in each row."""
    lengths = np.zeros(len(masks), np.int32)
    rows = np.arange(len(masks))
    while (active := masks.any(axis=1)).any():
        rows, masks = rows[active], masks[active]
        lengths[rows] += 1
        masks = masks[:, 1:] & masks[:, :-1] << 1
    return lengths


def _contains_sequence(terms: np.ndarray, pattern: np.ndarray) -> bool:
    return len(terms) >= len(pattern) and bool(
        (sliding_window_view(terms, len(pattern)) == pattern).all(axis=1).any()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-12))[:, None]


@dataclass(frozen=True)
class LeakFinder:
    """Fuzzy matcher for one benchmark batch, holding each passage's item id, padded terms, answer and embedding."""

    rules: LeakRules
    vocabulary: Vocabulary
    space: LatentSpace
    item_ids: list[int | None]
    passages: np.ndarray
    answers: list[np.ndarray]
    directions: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, items: pa.Table, rules: LeakRules
    ) -> "LeakFinder":
        words, answer_words = (
            Words.folded(items[name].to_pylist()) for name in ("text", "answer")
        )
        vocabulary = Vocabulary.of(words, answer_words)
        terms = vocabulary.terms(words)
        answers = np.split(vocabulary.terms(answer_words), answer_words.first[1:-1])
        trailing_terms = [
            item_terms[-_TRAILING_WORDS:]
            for item_terms in np.split(terms, words.first[1:-1])
        ]
        passage_offsets, item_offsets = words.passages(MAX_QUERY_WORDS)
        passages, _ = to_padded_blocks(terms, np.diff(passage_offsets), MAX_QUERY_WORDS)
        space = fit_latent_space(documents, vocabulary, passages, rules.rank)
        item_idx = segment_ids(np.diff(item_offsets))
        answers = [
            answers[i] if len(answers[i]) else trailing_terms[i] for i in item_idx
        ]
        item_ids = items["item_id"].take(item_idx).to_pylist()
        embeddings = space.embed(
            deduplicate_terms(passages).reshape(-1, EMBEDDED_WORDS)
        )
        unit_vectors = _l2_normalize(
            embeddings.reshape(len(passages), -1, embeddings.shape[1]).sum(axis=1)
        )
        return cls(rules, vocabulary, space, item_ids, passages, answers, unit_vectors)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        words = Words.folded(texts)
        terms = self.vocabulary.terms(words)
        leaks = [{} for _ in range(len(texts))]
        for text_idx, starts, passage_idx, cosines in self._candidates(words, terms):
            for i, evidence in self._check(
                terms,
                words.first[text_idx],
                words.first[text_idx + 1],
                starts,
                passage_idx,
            ):
                item_id = self.item_ids[passage_idx[i]]
                word_offset = starts[i] - words.first[text_idx[i]]
                leak = {
                    "item_id": item_id,
                    "word": word_offset,
                    "cosine": round(float(cosines[i]), 3),
                } | evidence
                best = leaks[text_idx[i]].setdefault(item_id, leak)
                leaks[text_idx[i]][item_id] = max(
                    best, leak, key=itemgetter("subsequence_share", "cosine")
                )
        return [list(leaks_by_item.values()) for leaks_by_item in leaks]

    def _candidates(
        self, words: Words, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of similar window-passage pairs as (text index, window start, passage index, cosine)."""
        blocks, blocks_per_text = to_padded_blocks(terms, words.counts, EMBEDDED_WORDS)
        text_idx = segment_ids(blocks_per_text)
        block_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(blocks_per_text)[text_idx]
        )
        has_next = block_idx + 1 < blocks_per_text[text_idx]
        starts = words.first[text_idx] + block_idx * EMBEDDED_WORDS
        blocks = np.pad(deduplicate_terms(blocks), ((0, 1), (0, 0)))
        step, pending = min(512, _COSINE_BATCH_SIZE // len(self.passages) + 1), []
        for low in range(0, len(text_idx), step):
            embeddings = self.space.embed(blocks[low : low + step + 1])
            include_next = has_next[low : low + step]
            cosines = (
                _l2_normalize(embeddings[:-1] + embeddings[1:] * include_next[:, None])
                @ self.directions.T
            )
            # A window spans two blocks, so a text's last block is already covered by the previous window, if any.
            cosines[~include_next & (block_idx[low : low + step] > 0)] = -np.inf
            window, passage_idx = np.divmod(
                np.flatnonzero(cosines >= self.rules.min_cosine), len(self.passages)
            )
            pending.append(
                (
                    text_idx[low + window],
                    starts[low + window],
                    passage_idx,
                    cosines[window, passage_idx],
                )
            )
            if (
                low + step >= len(text_idx)
                or sum(len(batch[0]) for batch in pending) >= _CHECK_BATCH_SIZE
            ):
                columns, pending = [
                    np.concatenate(column) for column in zip(*pending)
                ], []
                num_batches = max(1, len(columns[0]) // _CHECK_BATCH_SIZE)
                yield from zip(
                    *(np.array_split(column, num_batches) for column in columns)
                )

    def _check(
        self,
        terms: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        starts: np.ndarray,
        passage_idx: np.ndarray,
    ) -> Iterator[tuple[int, dict]]:
        """Yield (candidate index, evidence) for each confirmed leak. ``low`` and ``high`` bound its text's words."""
        lengths = self._lengths[passage_idx]
        rules = self.rules
        positions = np.maximum(starts - lengths, low)[:, None] + np.arange(
            PASSAGE_WORDS + 2 * lengths.max(initial=0)
        )
        in_bounds = (
            positions < np.minimum(starts + PASSAGE_WORDS + lengths, high)[:, None]
        )
        masks = self._matcher.masks(
            passage_idx, terms.take(positions, mode="clip") * in_bounds
        )
        matched = np.bitwise_or.reduce(masks, axis=1, keepdims=True)
        coverage = np.vecdot(
            np.unpackbits(matched.view(np.uint8), axis=1, bitorder="little"),
            self._weights[passage_idx],
        )
        may_be_copy = (
            reduce(
                np.bitwise_and,
                (matched[:, 0] >> shift for shift in range(rules.copied_words)),
            )
            > 0
        )
        rows = np.flatnonzero(may_be_copy | (coverage >= rules.paraphrase_share))
        for row, lcs_length, run_length in zip(
            rows, lcs_lengths(masks[rows]), longest_common_run_lengths(masks[rows])
        ):
            lcs_ratio = lcs_length / lengths[row]
            answer = self.answers[passage_idx[row]]
            overlap = min(lcs_ratio, coverage[row])
            margin = _ANSWER_WINDOW + len(answer)
            if overlap < rules.paraphrase_share and run_length < rules.copied_words:
                continue
            context = terms[
                max(starts[row] - margin, low[row]) : min(
                    starts[row] + PASSAGE_WORDS + margin, high[row]
                )
            ]
            answer_found = _contains_sequence(context, answer)
            if (
                run_length >= rules.copied_words
                or overlap >= rules.close_share
                or answer_found
            ):
                yield row, {
                    "subsequence_share": lcs_ratio,
                    "longest_run": run_length,
                    "answer_found": answer_found,
                }

    @cached_property
    def _matcher(self) -> TermMatcher:
        return TermMatcher(self.passages)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.count_nonzero(self.passages, axis=1)

    @cached_property
    def _weights(self) -> np.ndarray:
        """IDF weights normalized per passage. A repeated word's weight is split across its occurrences."""
        term_counts = np.bitwise_count(
            self._matcher.masks(np.arange(len(self.passages)), self.passages)
        )
        weights = self.space.idf[self.passages] / np.maximum(term_counts, 1)
        return weights / weights.sum(axis=1, keepdims=True)


def _tokenize_words(texts: pa.Array | list[str]) -> Words:
    """Split texts into normalized words, treating each character of a script written without spaces as a word."""
    return Words.folded(
        pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), _UNSPACED_CHARACTER, r" \0 "
        )
    )


@dataclass(frozen=True)
class CopyFinder:
    """Exact matcher for the short items in one benchmark batch.

    ``prefixes`` holds prefix hashes by length, and ``items`` maps each full-text hash to (item id, answer) pairs.
    """

    prefixes: list[np.ndarray]
    items: dict[int, list[tuple[int | None, np.ndarray]]]

    @classmethod
    def of(cls, items: pa.Table) -> "CopyFinder":
        words, answer_words = (
            _tokenize_words(items[name].to_pylist()) for name in ("text", "answer")
        )
        hashes = words.hashes()
        keys = np.zeros(len(items), np.uint64)
        prefixes = []
        items_by_key = {}
        for position in range(words.counts.max()):
            active = np.flatnonzero(words.counts > position)
            keys[active] = splitmix64(
                keys[active] + hashes[words.first[active] + position]
            )
            prefixes.append(np.unique(keys[active]))
        answers = np.split(answer_words.hashes(), answer_words.first[1:-1])
        for key, item_id, answer in zip(
            keys.tolist(), items["item_id"].to_pylist(), answers
        ):
            items_by_key.setdefault(key, []).append((item_id, answer))
        return cls(prefixes, items_by_key)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        words = _tokenize_words(texts)
        hashes = words.hashes()
        leaks = [{} for _ in range(len(texts))]
        for text_idx, start, stop, key in self._copies(words, hashes):
            text_hashes = hashes[words.first[text_idx] : words.first[text_idx + 1]]
            for item_id, answer in self.items[key]:
                if item_id in leaks[text_idx]:
                    continue
                margin = _ANSWER_WINDOW + len(answer)
                contexts = (
                    text_hashes[max(start - margin, 0) : start],
                    text_hashes[stop : stop + margin],
                )
                if not len(answer) or any(
                    _contains_sequence(context, answer) for context in contexts
                ):
                    evidence = {
                        "subsequence_share": 1.0,
                        "longest_run": stop - start,
                        "answer_found": len(answer) > 0,
                    }
                    leaks[text_idx][item_id] = {
                        "item_id": item_id,
                        "word": start,
                        "cosine": 1.0,
                    } | evidence
        return [list(leaks_by_item.values()) for leaks_by_item in leaks]

    def _copies(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start, stop, key) for each exact match, with offsets relative to the text.

        Each candidate is extended one word at a time while it still matches an item prefix.
        """
        text_idx = words.text_of_word
        starts = np.arange(len(hashes))
        keys = np.zeros_like(hashes)
        for length, prefixes in enumerate(self.prefixes, 1):
            keys = splitmix64(keys + hashes.take(starts + length - 1, mode="clip"))
            active = np.flatnonzero(
                pc.is_in(pa.array(keys), pa.array(prefixes)).to_numpy(
                    zero_copy_only=False
                )
            )
            active = active[
                starts[active] + length <= words.first[text_idx[active] + 1]
            ]
            if not len(active):
                return
            text_idx = text_idx[active]
            starts = starts[active]
            keys = keys[active]
            for i, offset, key in zip(
                text_idx.tolist(),
                (starts - words.first[text_idx]).tolist(),
                keys.tolist(),
            ):
                if key in self.items:
                    yield i, offset, offset + length, key


def _find_best_matches(
    finders: list[LeakFinder | CopyFinder], texts: pa.Array
) -> list[list[dict]]:
    """Run all finders and return the best match per item id for each text."""
    leaks = [{} for _ in range(len(texts))]
    for finder in finders:
        for best_by_item, matches in zip(leaks, finder.find(texts)):
            for leak in matches:
                best = best_by_item.get(leak["item_id"], leak)
                best_by_item[leak["item_id"]] = max(
                    best, leak, key=itemgetter("subsequence_share", "cosine")
                )
    return [list(best_by_item.values()) for best_by_item in leaks]


def _split_benchmark(benchmark: DataFrame, rules: LeakRules) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into batches, always returning at least one batch."""
    answer_expr = (
        "coalesce(string(answer), '')" if "answer" in benchmark.columns else "''"
    )
    items = project(
        benchmark,
        text="coalesce(text, '')",
        item_id="bigint(item_id)",
        answer=answer_expr,
    ).distinct()
    items = add_running_totals(
        items,
        [],
        ["item_id", "text", "answer"],
        {"size": "octet_length(text || answer) + 1"},
    )
    items = materialize(derive(items, lot=f"size DIV {rules.lot_bytes}"))
    return [
        items.filter(f"lot = {batch}")
        for (batch,) in sorted(items.select("lot").distinct().collect())
    ] or [items]


def _build_finders(
    documents: DataFrame, items: pa.Table, rules: LeakRules
) -> list[LeakFinder | CopyFinder]:
    """Build a ``LeakFinder`` for a batch's long items and a ``CopyFinder`` for its short items, where present."""
    texts = items["text"].to_pylist()
    word_counts = _tokenize_words(texts).counts
    answer_word_counts = Words.folded(items["answer"].to_pylist()).counts
    is_long = Words.folded(texts).counts >= max(rules.min_item_words, 1)
    is_short = (
        ~is_long
        & (word_counts > 0)
        & ((answer_word_counts > 0) | (word_counts >= rules.min_bare_words))
    )
    if skipped_ids := items.filter(~is_long & ~is_short)["item_id"].to_pylist():
        warnings.warn(
            f"{len(skipped_ids)} of {len(items)} benchmark items in a lot cannot be sought: they have no words, or fewer"
            f" than {rules.min_bare_words} and no answer. Their ids begin with {skipped_ids[:10]}.",
            stacklevel=2,
        )
    finders = (
        [LeakFinder.fit(documents, items.filter(is_long), rules)]
        if is_long.any()
        else []
    )
    return (
        [*finders, CopyFinder.of(items.filter(is_short))] if is_short.any() else finders
    )


def _build_leaks_column(
    documents: DataFrame, batch: DataFrame, rules: LeakRules
) -> Column:
    """Build the ``leaks`` column, listing each document's matches against one benchmark batch."""
    items = batch.toArrow().sort_by("size")
    finders = _build_finders(documents, items, rules) if len(items) else []
    if not finders:
        return array().cast(_LEAKS_SCHEMA).alias("leaks")
    return make_text_udf(
        documents.sparkSession, partial(_find_best_matches, finders), _LEAKS_SCHEMA
    )("text").alias("leaks")


def _materialize_leaks(
    documents: DataFrame, batches: list[DataFrame], rules: LeakRules
) -> DataFrame:
    """Run one job per benchmark batch and return each contaminated document's ``key`` and its leaks as ``stored``."""
    leak_dfs = []
    for batch_id, batch in enumerate(batches):
        hits = documents.select(
            "doc_id", "text", _build_leaks_column(documents, batch, rules)
        ).filter("size(leaks) > 0")
        leak_dfs.append(
            materialize(project(hits, "leaks", key=_DOCUMENT_KEY, lot=str(batch_id)))
        )
    return aggregate(
        union_all(leak_dfs),
        ["key"],
        stored="flatten(sort_array(collect_set(struct(lot, leaks))).leaks)",
    )


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked ``item_ids`` and the evidence (``leaks``) for each input row.

    The benchmark has columns ``item_id``, ``text`` and optionally ``answer``; a missing answer falls back to the
    item's trailing words. Matching ignores case and punctuation. Every window of a text is searched, and long items
    are matched passage by passage. Only the best match per item is reported, or the first in case of a tie. Null and
    empty texts are never flagged, and an empty benchmark flags nothing. Items are deduplicated, and null ids are
    passed through. Short items are matched exactly (see ``LeakRules``) and reported with a cosine of 1.
    """
    *prior_batches, last_batch = _split_benchmark(benchmark, rules)
    df = documents.select(
        "doc_id", "text", _build_leaks_column(documents, last_batch, rules)
    )
    if prior_batches:
        df = derive(df, key=_DOCUMENT_KEY).join(
            _materialize_leaks(documents, prior_batches, rules), "key", "left"
        )
        df = derive(df, leaks="concat(coalesce(stored, array()), leaks)")
    item_ids_expr = "array_sort(array_distinct(leaks.item_id))"
    return project(
        df,
        "doc_id",
        contaminated="size(leaks) > 0",
        item_ids=item_ids_expr,
        leaks="leaks",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_benchmark_leaks`` flags as contaminated, preserving all columns.

    The texts are shuffled once if the benchmark spans multiple batches; otherwise they are not shuffled.
    """
    *prior_batches, last_batch = _split_benchmark(benchmark, rules)
    clean_df = documents.filter(
        size(_build_leaks_column(documents, last_batch, rules)) == 0
    )
    return (
        join_document_results(
            clean_df,
            _materialize_leaks(documents, prior_batches, rules).select("key.*"),
            "anti",
        )
        if prior_batches
        else clean_df
    )
