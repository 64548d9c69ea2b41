import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staycast.llm import jobs
from staycast.llm.encoder import Encoder
from staycast.llm.token_counts import count_tokens
from staycast.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "'s",
    "'ll",
    "'",
    ".",
]
FRAGMENTS += [
    "the",
    "Tokenisation",
    "12345",
    "...",
    "e",
    "\u0301",
    "\u0316",
    "İ",
    "Σ",
    "漢字",
    "🙂",
    "가",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "|>",
    "é",
    "É",
    "×",
    "Да",
    ",",
    "!",
    '"',
    ")",
]


def make_edge_case_text(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=length))


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_VOCABULARY, jobs.PACKING_VOCABULARY]
)
def encoder(request):
    return Encoder.load(request.param)


def reference_token_ids(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_reference_tokenizer(encoder: Encoder) -> None:
    texts = ["", *(make_edge_case_text(seed, seed % 40) for seed in range(2000))]
    texts += [
        f"{char} a{char}. {char}{char},\n{char}b" for char in map(chr, range(0x600))
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(encoder, texts)
    assert np.array_equal(encoder.count(pa.array(texts)), np.diff(offsets))


def test_cached_word_encoding_matches_full_text_encoding(encoder):
    assert encoder.encodes_words_apart
    assert_matches_reference_tokenizer(encoder)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Encoder.load(jobs.PACKING_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    assert not encoder.encodes_words_apart
    assert_matches_reference_tokenizer(encoder)


def test_chunked_counts_match_full_text_counts(spark, encoder):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000] + [
        (20, generate_text(1, 20_000))
    ]
    rows += [
        (21, f"{generate_text(2, 50)} {'ab' * 400} {generate_text(3, 50)}"),
        (22, f"start{' ' * 900}end"),
    ]
    rows += [(seed, make_edge_case_text(seed, 400)) for seed in range(100, 200)]
    actual = count_tokens(
        documents(spark, rows, clashing=True),
        encoder,
        chunk_chars=200,
        overlap_chars=100,
    ).collect()
    reference_ids = reference_token_ids(encoder, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    assert sort_rows(tuple(row)[:3] for row in actual) == sort_rows(expected)
    by_id = {row.doc_id: row for row in actual}
    assert by_id[20].n_chunks > 400 and by_id[20].overlap_chars == 100
    assert sum(by_id[seed].overlap_chars == 100 for seed in range(100, 200)) > 20
    assert by_id[21].n_chunks == by_id[22].n_chunks == 1


def test_overlap_grows_until_it_contains_a_boundary(spark, encoder):
    text = f"{generate_text(2, 2000)} {'ab' * 200} {generate_text(3, 2000)}"
    actual = count_tokens(
        documents(spark, [(1, text)]), encoder, chunk_chars=200, overlap_chars=100
    ).first()
    assert (actual.n_tokens, actual.overlap_chars) == (
        len(reference_token_ids(encoder, [text])[0]),
        800,
    ) and actual.n_chunks > 5


def test_counts_tokens_for_every_duplicate_of_long_and_short_texts(
    spark, encoder, as_if_large
):
    texts = [generate_text(1, 200), generate_text(2, 5), None]
    counts = [len(ids) for ids in reference_token_ids(encoder, texts)]
    duplicates_df = documents(
        spark, [(doc_id, texts[doc_id % 3]) for doc_id in range(300)]
    )
    actual = collect_sorted_rows(
        count_tokens(duplicates_df, encoder, chunk_chars=200, overlap_chars=100),
        "doc_id",
        "n_tokens",
    )
    assert actual == [(doc_id, counts[doc_id % 3]) for doc_id in range(300)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), Encoder.load(jobs.COUNTING_VOCABULARY)
    ).isEmpty()


def test_job_matches_reference_tokenizer_on_sample_data(spark, tiny_dir):
    rows = collect_sorted_rows(
        read_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    reference_ids = reference_token_ids(
        Encoder.load(jobs.COUNTING_VOCABULARY), [text for _, text in rows]
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    assert (
        collect_sorted_rows(
            jobs.document_token_counts(spark, tiny_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
