"""Line-level deduplication: remove later copies of repeated line runs, found with a suffix array over line ids.

Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are ignored
and do not break a run. The corpus is ordered by ``doc_id`` (nulls last), then by line number.

Short lines can repeat by chance, so they are classified by frequency: a line is boilerplate if it occurs far more
often than expected for its length and the corpus size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from staycast.functions.scalars import quoted
from staycast.llm.frames import digest, join_document_results, with_group_aggregates
from staycast.llm.suffix_array import find_repeated_runs
from staycast.operators.frames import aggregate, derive, over, project
from staycast.runtime import materialize

MIN_LINES = 1
MIN_CHARS = 20

# A line is boilerplate if its count is at least max(COPIES, total lines * SHARE * FACTOR ** line length).
# Chance repeats increase with corpus size and decrease with line length, so a fixed threshold would not work.
BOILERPLATE_COPIES = 10
BOILERPLATE_SHARE = 0.01
BOILERPLATE_FACTOR = 2 / 3

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_digest"]
_TRIMMED_LINES = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"

# The single-element array binds the split lines once; otherwise the lambda would split the text again for every gap.
_TEXT_BETWEEN_RUNS = r"""
    transform(array(split(document.text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(verdict.runs.last_line, -1),
        array_append(verdict.runs.first_line, size(lines)),
        (after, before) -> slice(lines, after + 2, greatest(before - after - 1, 0))
    )), '\n'))[0]
"""


def _hash_lines_with_positions(documents: DataFrame) -> DataFrame:
    """Hash every non-blank line. Positions increase across the corpus and are consecutive within a document."""
    line_expr = f"struct(number AS line_no, length(line) AS chars, {digest('line')} AS line_digest)"
    lines_expr = f"filter(transform({_TRIMMED_LINES}, (line, number) -> {line_expr}), line -> line.chars > 0)"
    hashed = project(
        documents.select("doc_id", "text"),
        "doc_id",
        text_digest=digest("text"),
        lines=lines_expr,
    )
    ordered = hashed.distinct().orderBy(asc_nulls_last("doc_id"), "text_digest")
    return derive(
        ordered.selectExpr(*_DOCUMENT_KEY_COLUMNS, "inline(lines)"),
        position="monotonically_increasing_id()",
    )


def _find_duplicate_spans(lines: DataFrame) -> DataFrame:
    """Find contiguous spans of lines that each occur more than once. Every repeated run lies within one span."""
    min_count_expr = (
        f"{lines.count() * BOILERPLATE_SHARE} * pow({BOILERPLATE_FACTOR}, chars)"
    )
    lines = with_group_aggregates(
        lines, "line_digest", "position", "n > 1", line_id="min(position)", n="count(*)"
    )
    lines = derive(
        lines, boilerplate=f"n >= greatest({BOILERPLATE_COPIES}, {min_count_expr})"
    )
    window = over(_DOCUMENT_KEY_COLUMNS, ["position"], "ROWS UNBOUNDED PRECEDING")
    duplicates = derive(
        lines,
        stretch=f"position - count(*) {window}",
        chars_so_far=f"sum(chars) {window}",
    )
    lines_expr = "sort_array(collect_list(struct(line_no, line_id, chars, chars_so_far, boilerplate)))"
    return aggregate(
        duplicates,
        [*_DOCUMENT_KEY_COLUMNS, "stretch"],
        start="min(position)",
        chars="sum(chars)",
        lines=lines_expr,
    )


def find_repeated_line_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Find maximal runs of lines that also start earlier in the corpus, in the same document or another.

    Returns ``doc_id``, ``text_digest``, ``first_line`` and ``last_line`` (zero-based), ``n_lines`` and ``n_chars``.
    A run needs at least ``min_lines`` lines, and either at least ``min_chars`` characters or a boilerplate line. Short
    lines that repeat by chance are therefore kept unless they belong to such a run. Runs may overlap. Rows with the
    same id and text count as one document.
    """
    spans = _find_duplicate_spans(materialize(_hash_lines_with_positions(documents)))
    spans = spans.filter(
        f"chars >= {min_chars} OR array_contains(lines.boilerplate, true)"
    )
    spans = materialize(spans.filter(f"size(lines) >= {min_lines}"))
    runs = find_repeated_runs(project(spans, "start", symbols="lines.line_id"))
    runs = spans.join(
        aggregate(runs, ["start"], runs="collect_list(struct(offset, length))"), "start"
    )
    runs = runs.selectExpr(*_DOCUMENT_KEY_COLUMNS, "lines", "inline(runs)")
    runs = derive(runs, opening="lines[offset]", closing="lines[offset + length - 1]")
    runs = derive(
        runs, chars="closing.chars_so_far - opening.chars_so_far + opening.chars"
    )
    has_boilerplate = (
        "array_contains(slice(lines, offset + 1, length).boilerplate, true)"
    )
    return project(
        runs.filter(
            f"length >= {min_lines} AND (chars >= {min_chars} OR {has_boilerplate})"
        ),
        *_DOCUMENT_KEY_COLUMNS,
        first_line="opening.line_no",
        last_line="closing.line_no",
        n_lines="length",
        n_chars="chars",
    )


def _with_repeated_runs(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its ``runs`` (null if none) and deduplicated ``new_text``."""
    runs = find_repeated_line_runs(documents, min_lines, min_chars)
    runs_by_doc = aggregate(
        runs,
        _DOCUMENT_KEY_COLUMNS,
        runs="sort_array(collect_list(struct(first_line, last_line)))",
    )
    new_text = f"if(verdict.runs IS NULL, document.text, {_TEXT_BETWEEN_RUNS})"
    joined = join_document_results(documents, runs_by_doc, "left")
    return project(
        joined, "verdict.runs", new_text=new_text, document="struct(document.*)"
    )


def dedup_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the runs found by ``find_repeated_line_runs`` from each document.

    Returns ``doc_id``, ``text`` and ``removed_runs`` for every input row. The first occurrence of each line is kept,
    and blank lines inside a run are removed with it. Null, empty and unaffected texts are unchanged; a fully duplicated
    text becomes empty. Duplicate rows get the same result, and different texts with the same id are ordered by digest.
    Long texts only add prefix-doubling iterations.
    """
    deduped = _with_repeated_runs(
        documents.select("doc_id", "text"), min_lines, min_chars
    )
    return project(
        deduped,
        "document.doc_id",
        text="new_text",
        removed_runs="coalesce(runs, array())",
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all columns and dropping rows that become blank."""
    deduped = _with_repeated_runs(documents, min_lines, min_chars).filter(
        r"runs IS NULL OR new_text RLIKE '[^ \t\r\n]'"
    )
    columns = {name: f"document.{quoted(name)}" for name in documents.columns} | {
        "text": "new_text"
    }
    return deduped.select([col(source).alias(name) for name, source in columns.items()])
