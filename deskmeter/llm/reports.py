"""Reports that run each operator on a full corpus table with production settings."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    exists,
    floor,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from deskmeter.llm.alignment import align_tokenizers
from deskmeter.llm.batches import map_values
from deskmeter.llm.corpus import read_table, tokenizer_file
from deskmeter.llm.embedding_dedup import find_similar_vectors
from deskmeter.llm.exact_dedup import find_exact_duplicates
from deskmeter.llm.language_id import train_language_model
from deskmeter.llm.licenses import scan_licenses
from deskmeter.llm.mixing import MixPlan, mix_sources
from deskmeter.llm.near_dedup import find_near_duplicates
from deskmeter.llm.packing import pack_pieces, compute_shard_count
from deskmeter.llm.pii import BASE_KINDS, find_pii, format_spans
from deskmeter.llm.token_counts import count_tokens
from deskmeter.llm.tokenizing import tokenize_into_chunks
from deskmeter.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, train_toxicity
from deskmeter.llm.whitening import fit_whitening
from deskmeter.workspace import materialize_as_table

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
WHITENED_COMPONENTS = 16

# Integer quantization applied to embeddings before whitening: scale, zero point and exclusive limit on input magnitude.
_GRID_STEPS = 64
_GRID_ORIGIN = 1_000_000
_GRID_REACH = 2.0**56


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(read_table(spark, corpus, "documents"))


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's neighbor count and cluster, using a cosine similarity threshold of 0.9."""
    return find_similar_vectors(read_table(spark, corpus, "embeddings"))


def token_counts(
    spark: SparkSession, corpus: str, vocabulary: str = COUNTING_VOCABULARY
) -> DataFrame:
    """Count the tokens in each document's best-scoring segmentation under a SentencePiece vocabulary."""
    return count_tokens(
        read_table(spark, corpus, "documents"), tokenizer_file(vocabulary)
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words sampled from each document by `build_standard_mix`."""
    return build_standard_mix(read_table(spark, corpus, "documents")).taken()


def packed_sequences(
    spark: SparkSession, corpus: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each document chunk's token id checksum and its position in the packed training sequences."""
    docs = read_table(spark, corpus, "documents")
    chunks = tokenize_into_chunks(
        docs, tokenizer_file(tokenizer), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        compute_shard_count(docs),
    )


def exact_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in the group is retained."""
    return find_exact_duplicates(read_table(spark, corpus, "documents"))


def license_notices(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses detected in each document, the matching sentences and the usage category."""
    return scan_licenses(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(array_join(name, ",").alias(name) for name in ("licenses", "sentences")),
        "category",
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with `train_corpus_toxicity_model` and list the start:end spans of offending sentences."""
    spans = transform(
        "offending", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    scores = train_corpus_toxicity_model(spark, corpus).score(
        read_table(spark, corpus, "documents")
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending"),
    )


def whitened_embeddings(
    spark: SparkSession, corpus: str, num_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Return the whitened coordinate for each embedding and principal component, along with fit diagnostics.

    Vectors are quantized by rounding down and deduplicated before fitting, so duplicates do not bias the fit. `n` is
    the number of vectors fitted. `deviation` is exactly n^2 times the squared distance from their mean, or null on
    64-bit overflow. Vectors excluded by `fit_whitening` or outside the quantization range produce no rows.
    """

    def quantize(value: Column) -> Column:
        value = value.cast("double")
        return when(
            F.abs(value) < _GRID_REACH, floor(_GRID_STEPS * value) + _GRID_ORIGIN
        )

    embeddings = read_table(spark, corpus, "embeddings")
    quantized_df = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    distinct_df = materialize_as_table(quantized_df.select("embedding").distinct())
    whitening = fit_whitening(distinct_df, num_components)
    training_df = distinct_df.where(
        (size("embedding") == len(whitening.mean)) & ~exists("embedding", isnull)
    )
    whitened_df = quantized_df.select(
        "vec_id",
        _scaled_deviation(training_df, whitening.count).alias("deviation"),
        whitening.whitened(spark, col("embedding")).alias("coordinates"),
    )
    # With a non-outer explode, Spark would whiten every vector twice just to check that the array is non-empty.
    exploded_df = whitened_df.select(
        "*", posexplode_outer("coordinates").alias("axis", "whitened")
    )
    return exploded_df.where(col("axis").isNotNull()).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(whitening.explained.tolist())
        .cast("array<double>")[col("axis")]
        .alias("explained"),
        lit(whitening.identity_error(distinct_df)).alias("identity_error"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus, holding out a fifth of the documents."""
    docs = read_table(spark, corpus, "documents")
    is_held_out = _is_held_out(folds=5, fold=0)
    predictions = train_language_model(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def token_alignment(
    spark: SparkSession, corpus: str, tokenizers: Sequence[str] = ALIGNED_TOKENIZERS
) -> DataFrame:
    """Return each document's token alignment under two tokenizers and the corpus-wide frequency of its links."""
    alignment = align_tokenizers(
        read_table(spark, corpus, "documents"), *map(tokenizer_file, tokenizers)
    )
    # Spark chains this UDF with the one that formats the groups, so the formatted strings never leave Python.
    digest = map_values(
        spark,
        col("groups"),
        lambda groups: groups and sha256(groups.encode()).hexdigest(),
        "string",
    )
    groups = alignment.groups().select(
        "row", "n_a", "n_b", "n_groups", digest.alias("groups_sha256")
    )
    return groups.join(alignment.support(), "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def train_corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a third of the documents."""
    labels = read_table(spark, corpus, "labels").where(~_is_held_out())
    return train_toxicity(read_table(spark, corpus, "documents"), labels)


def _is_held_out(folds: int = 3, fold: int = 1) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _scaled_deviation(training_df: DataFrame, count: int) -> Column:
    """Sum (count * value - total)^2 over a row's embedding, using the per-dimension totals of `training_df`."""
    totals = (
        training_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    diffs = zip_with(
        "embedding",
        lit([total for _, total in sorted(totals)]).cast("array<long>"),
        lambda value, total: try_subtract(try_multiply(value, lit(count)), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
