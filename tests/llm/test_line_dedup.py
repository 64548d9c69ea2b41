import hashlib
import random
from collections import Counter
from os.path import commonprefix

from staycast.llm.line_dedup import dedup_lines, drop_repeated_lines
from staycast.llm.suffix_array import find_repeated_runs, build_suffix_array
from staycast.sources.tables import local_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def repetitive_sequences() -> dict[int, list[int]]:
    rng = random.Random(1)
    base = rng.choices(range(3), k=30)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(40)]
    sequences += [
        base,
        base[3:],
        base[:-5] + [7],
        base,
        [0] * 21,
        [0] * 19 + [1],
        [1, 2] * 9,
    ]
    return {100 * index: symbols for index, symbols in enumerate(sequences)}


def all_suffixes(sequences: dict[int, list[int]]) -> dict[int, list[int]]:
    return {
        start + offset: symbols[offset:]
        for start, symbols in sequences.items()
        for offset in range(len(symbols))
    }


def sequences_to_df(spark, sequences):
    return local_table(spark, sequences.items(), "start bigint, symbols array<bigint>")


def test_suffix_array_and_lcps_match_naive_sort(spark, as_if_large):
    sequences = repetitive_sequences()
    sorted_suffixes = sorted(
        (suffix, position) for position, suffix in all_suffixes(sequences).items()
    )
    lcps = [
        0,
        *(
            len(commonprefix([a, b]))
            for (a, _), (b, _) in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    result_df, count = build_suffix_array(sequences_to_df(spark, sequences), seed=2)
    assert count == len(sorted_suffixes)
    assert collect_sorted_rows(result_df, "slot", "position", "lcp") == [
        (n, sorted_suffixes[n][1], lcps[n]) for n in range(count)
    ]


def test_repeated_runs_match_brute_force_across_three_block_levels(spark):
    sequences = repetitive_sequences()
    suffixes = all_suffixes(sequences)
    longest_matches = {
        pos: max(
            (
                len(commonprefix([suffix, suffixes[prev_pos]]))
                for prev_pos in suffixes
                if prev_pos < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    maximal_runs = [
        (pos - pos % 100, pos % 100, n)
        for pos, n in longest_matches.items()
        if n and longest_matches.get(pos - 1, 0) <= n
    ]
    result_df = find_repeated_runs(
        sequences_to_df(spark, sequences), seed=8, block_suffixes=3
    )
    assert collect_sorted_rows(result_df, "start", "offset", "length") == maximal_runs


def reference_boilerplate(rows) -> set[str]:
    counts = Counter(
        line.strip(" \t\r")
        for _, text in set(rows)
        for line in (text or "").split("\n")
    )
    del counts[""]
    total = counts.total()
    return {
        line
        for line, n in counts.items()
        if n >= max(10, total / 100 * (2 / 3) ** len(line))
    }


def reference_line_dedup(rows, min_lines: int, min_chars: int) -> list[tuple]:
    """Deduplicate lines by brute force, checking every earlier occurrence of each line."""
    corpus, positions, deduped_texts, boilerplate = (
        [],
        {},
        {},
        reference_boilerplate(rows),
    )
    for doc_id, _, text in sort_rows(
        {(n, hashlib.md5((text or "").encode()).digest(), text) for n, text in rows}
    ):
        lines, doc_start = (text or "").split("\n"), len(corpus)
        line_numbers = [
            number for number, line in enumerate(lines) if line.strip(" \t\r")
        ]
        corpus += [*(lines[number].strip(" \t\r") for number in line_numbers), object()]
        removed = set()
        for pos in range(doc_start, doc_start + len(line_numbers)):
            for prev_pos in positions.setdefault(corpus[pos], []):
                length = next(
                    n
                    for n in range(len(line_numbers) + 1)
                    if corpus[pos + n] != corpus[prev_pos + n]
                )
                run = corpus[pos : pos + length]
                if length >= min_lines and (
                    sum(map(len, run)) >= min_chars or boilerplate.intersection(run)
                ):
                    removed |= set(
                        range(
                            line_numbers[pos - doc_start],
                            line_numbers[pos - doc_start + length - 1] + 1,
                        )
                    )
            positions[corpus[pos]].append(pos)
        deduped_texts[doc_id, text] = text and "\n".join(
            line for number, line in enumerate(lines) if number not in removed
        )
    return sort_rows((doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows)


def test_dedup_lines_matches_reference(spark):
    rng = random.Random(2)
    line_pool = [
        "",
        " ",
        "ok",
        "ok\r",
        "yes",
        *(generate_text(seed, seed) for seed in range(1, 9)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))))
        for doc_id in range(100, 160)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (
            12,
            "new\n" + "\n\n".join(EDGE_CASE_ROWS[-1][1].split("\n")[700:740]) + "\nend",
        ),
    ]
    rare_pairs = [
        f"{'a' * 14}{chars}\n{'b' * (chars - 16)}" for chars in (28, 29, 30, 31)
    ]
    rows += enumerate(rare_pairs * 2, 200)
    deduped_df = dedup_lines(
        documents(spark, rows, clashing=True), min_lines=2, min_chars=30
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == reference_line_dedup(
        rows, 2, 30
    )
    assert collect_sorted_rows(
        deduped_df.filter("doc_id = 12"), "text", "removed_runs"
    ) == [("new\nend", [(1, 79)])]


def test_removes_duplicates_but_keeps_first_occurrences_short_lines_and_empty_texts(
    spark,
):
    footer = "Subscribe to our weekly letter"
    body = generate_text(1, 20)
    rows = [
        (1, f"{body}\nok\n{footer}"),
        (2, f"ok\nnew\n  {footer}"),
        (3, f"{body}\nok\n{footer}\n"),
    ]
    rows += [(4, None), (5, ""), (None, f"{body}\nok\nlast")]
    deduped_df = drop_repeated_lines(documents(spark, rows, clashing=True))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "ok\nnew"),
        (4, None),
        (5, ""),
        (None, "last"),
    ]
    assert_columns_untouched(deduped_df)


def test_removes_frequent_short_headers_and_footers_but_keeps_incidental_repeats(spark):
    def make_body(n: int) -> str:
        lines = [f"line {number} of text {n}" for number in range(60)]
        incidental_repeats = ["So."] * (n % 8 == 0) + ["Quite rare."] * (n % 30 == 1)
        return "\n".join(lines[:30] + incidental_repeats + lines[30:])

    templates = ["{}\nRead more", "Ad\n{}", "{}"]
    rows = [(n, templates[n % 3].format(make_body(n))) for n in range(90)]
    expected = rows[:2] + [(n, make_body(n)) for n in range(2, 90)]
    assert (
        collect_sorted_rows(dedup_lines(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
