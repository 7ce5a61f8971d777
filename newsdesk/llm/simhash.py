"""Detect near-duplicates as connected components of SimHash fingerprints a few bits apart."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from xxhash import xxh64_intdigest

from newsdesk.llm.batches import select_id_and_text, make_text_udf
from newsdesk.llm.pigeonhole import find_hamming_neighbours
from newsdesk.llm.survivors import select_retained_rows, text_key
from newsdesk.operators.components import connected_components
from newsdesk.operators.groups import with_group_stats
from newsdesk.scratch import discard, materialize

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 14


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a 64-bit fingerprint of the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as a single shingle. Null, empty or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `component_id` and `kept` for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Each
    component is labelled with its smallest id, and that document is kept. Texts without words are
    matched normally, and texts are never truncated. Duplicate rows produce duplicate results, rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    df = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    df = materialize(df.select("doc_id", text_key(), fingerprint))

    # Deduplicate fingerprints so each is searched once, however many documents share it.
    first_doc = F.min(struct("doc_id", "text_key")).alias("first")
    distinct_fingerprints = materialize(
        df.groupBy("fingerprint").agg(first_doc, count("*").alias("copies"))
    )
    components = connected_components(
        find_hamming_neighbours(distinct_fingerprints, max_distance)
    )
    duplicates = (
        distinct_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        )
        .filter("copies > 1 OR group_id IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(group_id, fingerprint) AS group_id"
        )
    )
    representatives = with_group_stats(
        materialize(duplicates),
        "group_id",
        spread_by="fingerprint",
        leader=(F.min, "first"),
    )
    discard(distinct_fingerprints)
    # Both sides are shuffled only for this join, so AQE can split a hot fingerprint's partition.
    return df.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "leader IS NULL OR leader = struct(doc_id, text_key) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    return select_retained_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, `lower` and `split` are ASCII-only, as the fingerprint definition requires.
        words = text.lower().split()
        shingles = zip(
            *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
        while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            votes[row] += 2 * bits.sum(0, dtype=np.int32) - len(batch)
    return pa.array(np.packbits(votes > 0).view("<i8"))
