import hashlib
import re
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from newsdesk.llm import exact_dedup
from newsdesk.llm.exact_dedup import ChunkingConfig
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows

SMALL_CHUNKING = ChunkingConfig(smallest=16, mean_gap=32, largest=128)
COLLIDING_CHUNKING = ChunkingConfig(
    smallest=16, mean_gap=32, largest=128, digest_bits=1
)


def non_whitespace_bytes(text):
    return re.sub(r"[ \t-\r]", "", text or "").encode()


@pytest.fixture(scope="module")
def rows():
    random = Random(1)
    first = random_text(random, 200)
    second = random_text(random, 200)
    texts = [first + second, second + first, f"{first}\n\n{second}", first, f"{first}x"]
    texts += [
        "a b",
        "ab ",
        "\tab",
        "a\u00a0b",
        "A b",
        "é é",
        "éé  ",
        *["hot copy"] * 40,
    ]
    return edge_case_rows() + list(
        zip(random.sample(range(100, 200), len(texts)), texts)
    )


def test_chunks_are_content_defined_and_within_size_limits():
    def split_last_text(*texts):
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        boundaries = exact_dedup.find_chunk_boundaries(data, offsets, SMALL_CHUNKING)[
            -1
        ]
        return [data[start:end] for start, end in pairwise([*boundaries, len(data)])]

    text = non_whitespace_bytes(random_text(Random(2), 3_000)) + b"z" * 1_000
    assert (
        split_last_text(b"another text", b"", text) == split_last_text(text)
        and b"".join(split_last_text(text)) == text
    )
    assert all(16 <= len(chunk) <= 128 for chunk in split_last_text(text)[:-1])
    assert (
        len(set(split_last_text(b"inserted" + text)) - set(split_last_text(text))) <= 3
    )


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), COLLIDING_CHUNKING],
    ids=["usual", "colliding digests"],
)
def test_duplicate_groups_match_full_text_comparison(spark, rows, chunking):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[non_whitespace_bytes(text)].append((-len(text or ""), doc_id))
    expected = [
        (
            doc_id,
            min(members)[1],
            len(members),
            rank == 0,
            hashlib.sha256(text).hexdigest(),
        )
        for text, members in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    ]
    actual = exact_dedup.find_exact_duplicates(documents(spark, rows), chunking)
    assert collect_sorted_rows(actual.drop("text_key")) == sorted(expected)


def test_recipes_reconstruct_texts_from_chunk_dictionary(spark, rows):
    docs = documents(spark, rows)
    entries = collect_sorted_rows(
        exact_dedup.build_chunk_dictionary(docs, COLLIDING_CHUNKING)
    )
    dictionary = {(digest, variant): content for digest, variant, content in entries}
    assert len(set(dictionary.values())) == len(entries)
    recipes = collect_sorted_rows(
        exact_dedup.build_chunk_recipes(docs, COLLIDING_CHUNKING), "doc_id", "recipe"
    )
    reconstructed = {
        (doc_id, b"".join(dictionary[*c.values()] for c in recipe))
        for doc_id, recipe in recipes
    }
    assert reconstructed == {
        (doc_id, non_whitespace_bytes(text))
        for doc_id, text in rows
        if doc_id is not None
    }


def test_dedup_keeps_one_complete_row_per_text(spark, rows):
    docs = documents(spark, rows)
    deduped_rows = collect_sorted_rows(exact_dedup.drop_exact_duplicates(docs))
    input_rows = collect_sorted_rows(docs)
    texts = {non_whitespace_bytes(text) for doc_id, text in rows if doc_id is not None}
    assert sorted(non_whitespace_bytes(row[1]) for row in deduped_rows) == sorted(texts)
    assert all(row in input_rows for row in deduped_rows)
