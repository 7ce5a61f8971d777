"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. The first four
stages only filter rows and pass all input columns through unchanged. Texts are never truncated,
and empty input produces empty output. Both classifiers are trained on the `documents` and `labels`
tables in the data directory, so the models do not depend on upstream filtering.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from newsdesk.llm import exact_dedup, language, packing, queries, simhash, toxicity
from newsdesk.llm.queries import read_corpus_table
from newsdesk.llm.tokens import tokenizer_file
from newsdesk.scratch import new_scratch_path, scratch_scope
from newsdesk.session import build_session

MIN_LANGUAGE_SCORE = 0.4
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    An executor holds several copies of each task's batch, some off-heap, and the default limit is
    64 MB. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no known language.

    Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    model = language.fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(train_docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null text is treated as empty, identical rows count as duplicates, and rows with a null id are
    dropped.
    """
    configure_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts with no words form a single cluster, identical rows count as duplicates, and rows with a
    null id are dropped.
    """
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token `ids`, `sequence_id` and `offset`.

    Null or empty text yields only the end token. Duplicate rows are all packed, and extra columns
    are ignored. Use `packing.assemble_sequences` to combine the chunks into one row per sequence.
    """
    configure_arrow_batch_size(spark)
    tokenizer = tokenizer_file(queries.WORD_TOKENIZER)
    max_tokens = queries.SEQUENCE_TOKENS
    chunks = packing.tokenize_into_pieces(
        docs, tokenizer, queries.WORD_END_ID, max_tokens
    )
    return packing.pack_pieces(chunks, max_tokens)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to its own subdirectory of `output_dir`, a new directory that
    defaults to a shared scratch path. A stage's intermediate tables are cleaned up before the next
    stage reads its output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
