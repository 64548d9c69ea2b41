"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's reference text. Cross entropy is
estimated as the phrase count times the bits needed to encode an offset into that reference, and the language with the
lowest estimate is predicted. A suffix automaton of the reference finds the longest matches with one lookup per byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from staycast.llm.arrays import (
    to_padded_blocks,
    lengths_to_offsets,
    segment_sums,
    softmax,
)
from staycast.llm.frames import sample_prefilter_expr, make_text_udf
from staycast.llm.text import Words
from staycast.operators.frames import aggregate
from staycast.operators.ordered import top_n_per_group
from staycast.runtime import materialize
from staycast.sources.tables import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Block size for parsing, which is vectorized over thousands of blocks. Phrases never span a block boundary.
BLOCK_BYTES = 256

_EXCERPT_CHARS = 256
_EXCERPTS_PER_LANGUAGE = 1000
_LETTER = r"\p{L}"
_PADDING, _FOREIGN = 0, 1


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. From state 0, the automaton accepts exactly the substrings of ``reference``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """A suffix automaton stored as a dense transition table, where a missing transition starts a new phrase.

    The table begins with one phrase-start row per symbol, so counting visits to these rows gives the number of
    phrases in a text. Each entry is the offset of the next row in the flattened table.
    """

    symbol_of_byte: np.ndarray
    table: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> "CrossParser":
        alphabet = sorted(set(reference))
        n_symbols = len(alphabet) + 2
        symbol_of_byte = np.full(256, _FOREIGN, np.uint8)
        symbol_of_byte[[0, *alphabet]] = [_PADDING, *range(2, n_symbols)]
        states = build_suffix_automaton(reference.translate(symbol_of_byte.tobytes()))
        table = np.tile(
            np.arange(n_symbols, dtype=np.int32), (n_symbols + len(states), 1)
        )
        for state, transitions in enumerate(states):
            for symbol, target in transitions.items():
                table[n_symbols + state, symbol] = n_symbols + target
        table[2:n_symbols] = table[table[n_symbols, 2:]]
        table[:, _PADDING] = n_symbols
        # A phrase is encoded as either an offset into the reference or one literal byte.
        return cls(
            symbol_of_byte, table * n_symbols, float(np.log2(len(reference) + 256))
        )

    def count_phrases(self, columns: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. Zero bytes are treated as padding."""
        flat_table = self.table.ravel()
        phrase_start_limit = self.table.shape[1] ** 2
        row_offsets = np.full(
            columns.shape[1], _FOREIGN * self.table.shape[1], np.int32
        )
        phrase_counts = np.zeros(columns.shape[1], np.int32)
        symbols = np.frombuffer(
            columns.tobytes().translate(self.symbol_of_byte.tobytes()), np.uint8
        )
        for current_symbols in symbols.reshape(columns.shape):
            row_offsets = flat_table.take(row_offsets + current_symbols)
            phrase_counts += row_offsets < phrase_start_limit
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    parsers: dict[str, CrossParser]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        is_classifiable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(self.parsers)
        if is_classifiable.any():
            words = Words.folded(texts.filter(is_classifiable))
            lengths = np.diff(words.bounds[words.first])
            blocks, blocks_per_text = to_padded_blocks(words.data, lengths, BLOCK_BYTES)
            columns = np.ascontiguousarray(blocks.T)
            phrase_counts = np.column_stack(
                [parser.count_phrases(columns) for parser in self.parsers.values()]
            )
            phrase_bits = np.array(
                [parser.phrase_bits for parser in self.parsers.values()]
            )
            total_bits = (
                segment_sums(phrase_counts, lengths_to_offsets(blocks_per_text))
                * phrase_bits
            )
            languages[is_classifiable] = np.array(list(self.parsers), object)[
                total_bits.argmin(axis=1)
            ]
            scores[is_classifiable] = softmax(-total_bits / phrase_bits.mean()).max(
                axis=1
            )
            entropies[is_classifiable] = total_bits.min(axis=1) / lengths
        fields = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(entropies, mask=~is_classifiable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def _sample_per_language(df: DataFrame, count: int) -> DataFrame:
    """Select the ``count`` lowest hashes per language, prefiltering to about twice that many to avoid data skew."""
    hashes_df = materialize(df.select("lang", "draw").distinct())
    language_counts = collect_bounded(
        aggregate(hashes_df, ["lang"], size="count(*)"), MAX_LANGUAGES, "languages"
    )
    with_counts_df = hashes_df.join(
        broadcast(df.sparkSession.createDataFrame(language_counts)), "lang"
    )
    candidates_df = with_counts_df.filter(sample_prefilter_expr(count, "size"))
    return top_n_per_group(candidates_df, ["lang"], ["draw"], count, "place")


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 256,
    reference_bytes: int = 1 << 15,
) -> LanguageModel:
    """Fit a language identification model on documents labelled with a ``lang`` column.

    The training sample is bounded: ``documents_per_language`` documents are sampled by hash, and distinct excerpts
    from throughout them form a reference text of at most ``reference_bytes``. Rows with a null ``lang`` or no letters
    are ignored, and duplicate rows count once. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_df = valid_df.select("lang", "text", xxhash64("text").alias("draw"))
    sample_keys_df = _sample_per_language(valid_df, documents_per_language)
    sample_df = valid_df.join(broadcast(sample_keys_df), ["lang", "draw"], "semi")
    excerpts_df = sample_df.selectExpr(
        "lang",
        f"explode(regexp_extract_all(text, '.{{1,{_EXCERPT_CHARS}}}', 0)) AS excerpt",
    )
    excerpts_df = excerpts_df.filter(col("excerpt").rlike(_LETTER)).distinct()
    sampled_excerpts_df = top_n_per_group(
        excerpts_df, ["lang"], ["xxhash64(excerpt)"], _EXCERPTS_PER_LANGUAGE, "place"
    )
    references_df = aggregate(
        sampled_excerpts_df,
        ["lang"],
        excerpts="sort_array(collect_list(struct(place, excerpt))).excerpt",
    )
    return LanguageModel(
        {
            language: CrossParser.of(
                Words.folded(texts).data[:reference_bytes].tobytes()
            )
            for language, texts in sorted(references_df.collect())
        }
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each input row, in a single scan.

    Texts are parsed without truncation, ignoring case and punctuation. The score is the predicted language's softmax
    probability over normalised phrase counts; ties are broken alphabetically. If the text is null or has no letters,
    or the model has no languages, the result is ``und`` with score 0 and a null ``bits_per_byte``.
    """
    return_type = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    predict_udf = make_text_udf(documents.sparkSession, model.predict, return_type)
    return documents.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
