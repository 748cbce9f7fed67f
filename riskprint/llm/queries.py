"""Predefined jobs over a directory of corpus tables. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    rint,
    sha2,
    size,
    transform,
)

from riskprint.llm.approximation_search import build_approximation_file, search
from riskprint.llm.character_models import fit_character_models
from riskprint.llm.curve_packing import pack_along_curve
from riskprint.llm.decontamination import find_leaks
from riskprint.llm.embedding_duplicates import embedding_components
from riskprint.llm.fuzzy_passages import find_repeated_passages
from riskprint.llm.merkle_manifest import audit, write_manifest
from riskprint.llm.near_duplicates import near_duplicate_classes
from riskprint.llm.repeated_bytes import remove_repeated_bytes
from riskprint.llm.secret_samples import build_labelled_samples
from riskprint.llm.secret_scan import SECRET_RULES, SecretScanner, find_secrets
from riskprint.llm.spelling_variants import group_spellings, extract_words
from riskprint.llm.suffix_tree_model import fit_suffix_tree, score_texts
from riskprint.llm.tables import in_fold, read_corpus_table
from riskprint.llm.token_attribution import (
    SENTENCE_STARTS,
    attribute_tokens,
    split_sections,
)
from riskprint.llm.tokenizing import read_tokenizer_file
from riskprint.llm.toxicity import fit_toxicity_filter, score_toxicity
from riskprint.session import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds, and under its root."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token that spans a boundary counts toward the sentence with most of its characters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ranks = read_tokenizer_file(spark, COUNTING_TOKENIZER)
    counts = attribute_tokens(
        docs, split_sections(SENTENCE_STARTS, "sentence"), ranks, "majority"
    )
    return counts.withColumn("tokens", col("tokens").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("keep")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer_file(spark, PACKING_TOKENIZER)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_along_curve(docs, tokenizer, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_filter(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages that are exact or fuzzy duplicates of earlier text, each with its source."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, with components quantized to 1/256."""
    # Emulate floor with rint, because floor would convert a non-finite component to a finite number.
    scaled = transform("embedding", lambda value: value.cast("double") * 256)
    quantized = transform(
        scaled, lambda value: rint(value) - (rint(value) > value).cast("int")
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    neighbors = search(build_approximation_file(vectors, max_k=5), queries, k=5)
    return neighbors.select(
        "query_id", "rank", "vec_id", col("whole_score").alias("score")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts per kind and a digest of rule-based matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    secrets_df = find_secrets(
        docs,
        SecretScanner(
            fit_character_models(build_labelled_samples(docs)), whole_matches=True
        ),
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    rule_kinds = [kind for kind, *_ in SECRET_RULES]
    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in (*rule_kinds, "random")
    }
    digest = sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256")
    return secrets_df.select(
        "doc_id",
        *map(counts.get, rule_kinds),
        digest,
        format_spans("secrets").alias("spans"),
        counts["random"],
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item or a paraphrase of one. Returns one row per document and item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of."""
    return group_spellings(
        extract_words(read_corpus_table(spark, data_dir, "documents"))
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the corpus with an inclusion proof for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return audit(write_manifest(docs, new_scratch_path(spark, "manifest")), docs)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))
