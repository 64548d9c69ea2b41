import difflib
import random
import re
from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jobs
from staycast.llm.arrays import to_padded_blocks
from staycast.llm.decontamination import (
    LeakRules,
    TermMatcher,
    longest_common_run_lengths,
    lcs_lengths,
    drop_contaminated,
    find_benchmark_leaks,
)
from staycast.llm.latent import PASSAGE_WORDS, Vocabulary, fit_latent_space
from staycast.llm.text import Words
from staycast.sources.tables import local_table, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

TERMS = st.lists(st.sampled_from([1, 255, 257, 65537]), min_size=1, max_size=64)


def benchmark(spark, rows):
    return local_table(spark, rows, "item_id bigint, text string, answer string")


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Simulate a paraphrase by replacing the given fraction of words with random ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), int(fraction * len(words))):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


@settings(database=None, deadline=None)
@given(TERMS, TERMS)
def test_bit_parallel_matching_agrees_with_dynamic_programming(passage, context):
    dp_table = np.zeros((len(passage) + 1, len(context) + 1), int)
    for (i, j), _ in np.ndenumerate(dp_table[1:, 1:]):
        dp_table[i + 1, j + 1] = (
            dp_table[i, j] + 1
            if passage[i] == context[j]
            else max(dp_table[i, j + 1], dp_table[i + 1, j])
        )
    matcher = TermMatcher(np.pad([passage], ((0, 0), (0, 64 - len(passage)))))
    masks = matcher.masks(np.array([0]), np.array([[*context, 0, 0]]))
    assert lcs_lengths(masks) == dp_table[-1, -1]
    assert (
        longest_common_run_lengths(masks)
        == difflib.SequenceMatcher(None, passage, context).find_longest_match().size
    )


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [generate_text(seed, 100, vocabulary=200) for seed in range(80)]
    query_texts = [generate_text(99, 30, vocabulary=200)]
    vocabulary = Vocabulary.of(Words.folded(query_texts))
    corpus, queries = (
        to_padded_blocks(vocabulary.terms(words), words.counts, PASSAGE_WORDS)[0]
        for words in map(Words.folded, (texts, query_texts))
    )
    space = fit_latent_space(
        documents(spark, enumerate(texts)).repartition(3), vocabulary, queries, rank=10
    )
    term_presence = np.array(
        [np.bincount(row, minlength=vocabulary.size) > 0 for row in (*corpus, *queries)]
    )[:, 1:]
    assert space.idf[1:] == pytest.approx(
        np.log((len(term_presence) + 1) / (term_presence.sum(axis=0) + 0.5)), rel=1e-5
    )
    tfidf = (
        term_presence
        * space.idf[1:]
        / np.linalg.norm(term_presence * space.idf[1:], axis=1, keepdims=True)
    )
    tfidf[: len(corpus)] /= np.sqrt(len(corpus))
    basis, scales = np.linalg.qr(space.coordinates[1:] / space.idf[1:, None])
    assert np.abs(scales / scales[0, 0]) == pytest.approx(np.eye(10), abs=1e-3)
    assert (
        np.square(tfidf @ basis).sum()
        > 0.98 * np.linalg.eigvalsh(tfidf @ tfidf.T)[-10:].sum()
    )


def test_query_passages_have_same_total_weight_as_corpus(spark):
    topics = [
        " ".join(f"topic{topic}word{n}" for n in range(PASSAGE_WORDS))
        for topic in range(4)
    ]
    items = Words.folded(
        [
            " ".join(f"item{item}word{n}" for n in range(PASSAGE_WORDS))
            for item in range(12)
        ]
    )
    vocabulary = Vocabulary.of(items)
    corpus, queries = (
        vocabulary.terms(words).reshape(-1, PASSAGE_WORDS)
        for words in (Words.folded(topics), items)
    )
    texts = [
        topic.replace(f"{omitted_word} ", "")
        for topic in topics
        for omitted_word in topic.split()[:10]
    ]
    space = fit_latent_space(
        documents(spark, enumerate(texts)), vocabulary, queries, rank=4
    )
    # Each topic has 1/4 of the corpus weight and each item 1/12, so the top four components correspond to the topics.
    squared_loadings = np.square(space.coordinates[1:] / space.idf[1:, None]).sum(
        axis=1
    )
    assert squared_loadings[np.unique(corpus) - 1].sum() > 0.95 * squared_loadings.sum()


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(spark):
    items = [
        (item_id, generate_text(10_000 + item_id, 15 + item_id % 70), None)
        for item_id in range(600)
    ]
    leaked_texts = [text.upper().replace(" ", ", ") for _, text, _ in items[:100]]
    leaked_texts += [
        replace_random_words(text, 0.25, item_id) for item_id, text, _ in items[100:300]
    ]
    rows = [
        (n, f"{generate_text(n, n % 150)} {text}\n{generate_text(n + 5000, n % 90)}")
        for n, text in enumerate(leaked_texts)
    ]
    rows += [(n, generate_text(n, 300)) for n in range(1000, 1500)]
    item_ids_by_doc = dict(
        collect_sorted_rows(
            find_benchmark_leaks(documents(spark, rows), benchmark(spark, items)),
            "doc_id",
            "item_ids",
        )
    )
    assert all(item_ids_by_doc[n] == [n] for n in range(100))
    assert np.mean([item_ids_by_doc[n] == [n] for n in range(100, 300)]) >= 0.9
    assert not any(item_ids_by_doc[n] for n in range(1000, 1500))


def test_drop_contaminated_handles_answers_partial_copies_batching_and_edge_cases(
    spark,
):
    question = generate_text(901, 30, vocabulary=10**6)
    long_item = generate_text(902, 300, vocabulary=10**6)
    paraphrase = " ".join(
        word if index % 2 or index < 4 else "other"
        for index, word in enumerate(question.split())
    )
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (None, long_item, None),
        (3, None, "x"),
    ]
    items += [(4, "", None), (5, generate_text(7, 3), None)]
    contaminated_rows = [
        (20, f"{paraphrase}. The answer is Forty-Two."),
        (21, f"{EDGE_CASE_ROWS[-1][1]} {long_item[900:1100]}"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (22, f"{paraphrase}. The answer is seven."),
        (23, "forty two"),
    ]
    rules = LeakRules(lot_bytes=len(long_item) + 100)
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows, clashing=True),
        benchmark(spark, items),
        rules,
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(clean_rows)
    assert_columns_untouched(clean_df)


def test_large_benchmark_is_searched_one_batch_at_a_time(spark):
    items = [
        (item_id, generate_text(700 + item_id, 30, vocabulary=10**6), None)
        for item_id in range(3)
    ]
    first, second, third = (text for _, text, _ in items)
    rows = [
        (1, f"{third} {generate_text(1, 90)} {first}"),
        (2, second),
        (2, second),
        (2, generate_text(2, 50)),
    ]
    rows += [(None, first), (3, None)]
    rules = LeakRules(lot_bytes=100)
    result_df = find_benchmark_leaks(
        documents(spark, rows, clashing=True), benchmark(spark, items), rules
    )
    expected = [
        (1, [0, 2], 2),
        (2, [1], 1),
        (2, [1], 1),
        (2, [], 0),
        (None, [0], 1),
        (3, [], 0),
    ]
    assert collect_sorted_rows(
        result_df.selectExpr("*", "size(leaks) AS n"), "doc_id", "item_ids", "n"
    ) == sort_rows(expected)
    with redirect_stdout(StringIO()) as plan:
        result_df.explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1


def test_matches_short_items_exactly_and_warns_about_unsearchable_items(spark):
    # The questions and answers are made up for this test.
    question = "Which river runs through old Velmora town?"
    chinese_question = "小明有五个苹果又买了三个，他现在一共有几个苹果"
    items = [
        (1, question, "The Oss"),
        (2, chinese_question, None),
        (3, "Name the five moons of Quill", None),
    ]
    items += [
        (4, "Red or blue?", "blue"),
        (5, generate_text(903, 30, vocabulary=10**6), None),
    ]
    items += [(6, "Why not?", None), (7, "?!", "x"), (8, None, None)]
    cases = [
        (f"{generate_text(1, 200)} {question.upper()}\nAnswer: the Oss.", [1]),
        (f"{question} Nobody knows. {generate_text(2, 200)} The Oss", []),
        ("Which river runs through old Velmora township? The Oss", []),
        (f"请回答{chinese_question}呢", [2]),
        (f"{items[4][1]}. Name the five moons of Quill", [3, 5]),
        ("Name the five", []),
        ("moons of Quill", []),
        ("Red or blue? Why not?", []),
        ("Blue is the answer to: red or blue?", [4]),
        (None, []),
    ]
    corpus = documents(spark, enumerate(text for text, _ in cases)).coalesce(1)
    with pytest.warns(UserWarning, match=r"3 of 8 benchmark items .* \[6, 7, 8\]"):
        result_df = find_benchmark_leaks(corpus, benchmark(spark, items))
        assert collect_sorted_rows(result_df, "doc_id", "item_ids") == list(
            enumerate(ids for _, ids in cases)
        )
    clean_df = drop_contaminated(
        documents(spark, [*EDGE_CASE_ROWS, (20, cases[0][0])]),
        benchmark(spark, items[:1]),
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert find_benchmark_leaks(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 20), None)])
    ).isEmpty()
    result_df = find_benchmark_leaks(
        documents(spark, [(1, "words")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated", "item_ids") == [
        (1, False, [])
    ]
    result_df = find_benchmark_leaks(
        documents(spark, [(1, None), (2, "")]),
        benchmark(spark, [(1, generate_text(1, 20), None)]),
    )
    assert collect_sorted_rows(result_df, "contaminated") == [(False,), (False,)]


def test_job_matches_ngram_overlap_baseline(spark, sample_dir):
    def collect_ngrams(table: str, id_column: str) -> dict[int, set]:
        rows = collect_sorted_rows(
            read_table(spark, sample_dir, table), id_column, "text"
        )
        words_by_id = {
            row_id: re.findall(r"[^\W_]+", text.lower()) for row_id, text in rows
        }
        return {
            row_id: set(zip(*(words[offset:] for offset in range(13))))
            for row_id, words in words_by_id.items()
        }

    item_ngrams = collect_ngrams("benchmark", "item_id")
    expected = [
        (
            doc_id,
            [item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams],
        )
        for doc_id, doc_ngrams in collect_ngrams("documents", "doc_id").items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )
