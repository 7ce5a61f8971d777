"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from newsdesk.llm import (
    bpe,
    exact_dedup,
    licences,
    packing,
    simhash,
    token_store,
    top_k,
    url_filter,
)
from newsdesk.llm.language import fit_language_model
from newsdesk.llm.sampling import assign_fold
from newsdesk.llm.tokens import tokenizer_file
from newsdesk.llm.toxicity import fit_toxicity_model
from newsdesk.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 4_096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUANTIZATION_SCALE = 64
QUERY_EVERY = 20
NEIGHBOURS = 20

URL_RULES = """
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
    AS rules (verdict, host, path)
"""


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages` from a data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a compressed store and return each document's offset and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(docs, store_path, tokenizer_path, BYTE_END_ID)
    stored = token_store.read_documents(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantised inner product."""
    vector = top_k.quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    vectors = read_corpus_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k.top_inner_products(queries, vectors, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence matches and their line ranges."""
    return licences.scan_licences(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return simhash.find_near_duplicates(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, WORD_END_ID, SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out of training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is retained, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, sf_dir, "documents")
    ).drop("text_key")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return url_filter.apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"), spark.sql(URL_RULES)
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document and return checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    encoded = bpe.encode_documents(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
