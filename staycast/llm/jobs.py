"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Each job reads only what it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.llm.decontamination import find_benchmark_leaks
from staycast.llm.encoder import Encoder
from staycast.llm.language import fit_language_model, identify_languages
from staycast.llm.licences import fit_licence_model, scan_licences
from staycast.llm.line_dedup import dedup_lines
from staycast.llm.packing import split_documents, pack_pieces
from staycast.llm.quality import QualityModel, fit_quality_model, score_quality
from staycast.llm.sharding import SHARD_BYTES, write_shards
from staycast.llm.simhash import find_simhash_groups
from staycast.llm.token_counts import count_tokens
from staycast.llm.top_k import quantize_embeddings, top_k_join
from staycast.operators.frames import derive, project
from staycast.runtime import spread
from staycast.sources.tables import read_table
from staycast.sources.versions import resolve_job_output

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

# Deterministic 25% holdout split, excluded from training so it can be used to measure model accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

# DuckDB reference implementation of ``nearest_embeddings``. The tests compare the job's output against it.
NEAREST_EMBEDDINGS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors found ON asked.vec_id != found.vec_id
        WHERE asked.vec_id % {QUERY_EVERY} = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= {NEIGHBOURS}
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _add_held_out_flag(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents, excluding the holdout set."""
    labels_df = read_table(documents.sparkSession, data_dir, "labels").filter(
        f"NOT ({IS_HELD_OUT})"
    )
    return fit_quality_model(documents, project(labels_df, "doc_id", label="quality"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a training sequence, replacing its token ids with a checksum."""
    chunks_df = split_documents(
        documents,
        Encoder.load(PACKING_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        derive(chunks_df, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels outside the holdout set."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(f"NOT ({IS_HELD_OUT})")
    )
    return _add_held_out_flag(
        identify_languages(_read_documents(spark, data_dir), model)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document and locate the matching paragraphs."""
    model = fit_licence_model(read_table(spark, data_dir, "documents"))
    return scan_licences(_read_documents(spark, data_dir), model)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        Encoder.load(COUNTING_VOCABULARY, tokenizer_dir),
    )
    over_limit_expr = f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", over_limit_expr, "n_chunks", "overlap_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, returning each document with the positions of its removed runs."""
    return dedup_lines(_read_documents(spark, data_dir))


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each written document's shard assignment."""
    with resolve_job_output(
        spark, out_dir, "sharded_documents"
    ).publish() as output_path:
        written_df, manifest_df = write_shards(
            read_table(spark, data_dir, "documents"), output_path, max_bytes
        )
    assignments_df = project(
        written_df,
        "doc_id",
        shard=written_df.columns[-1],
        n_bytes="bigint(coalesce(octet_length(text), 0))",
    )
    shards_df = project(
        manifest_df, "shard", "depth", "prefix", "oversized", shard_bytes="n_bytes"
    )
    return assignments_df.join(shards_df, "shard").select(
        "doc_id", "n_bytes", *shards_df.columns
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by quantized inner product, excluding self-matches."""
    vectors_df = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return top_k_join(
        vectors_df.filter(f"vec_id % {QUERY_EVERY} = 0"), vectors_df, NEIGHBOURS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document copies or paraphrases."""
    return find_benchmark_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels outside the holdout set."""
    documents = _read_documents(spark, data_dir)
    return _add_held_out_flag(
        score_quality(documents, train_quality_classifier(documents, data_dir))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into training sequences, aiming to minimise the number of sequences."""
    return build_packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    return derive(
        find_simhash_groups(_read_documents(spark, data_dir)),
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
    )
