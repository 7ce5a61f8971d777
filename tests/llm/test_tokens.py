"""Check word-by-word encoding and newsdesk's BPE implementation against the tokenizers library."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsdesk.llm import bpe
from newsdesk.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from newsdesk.llm.tokens import library_encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    edge_case_rows,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000aBst'<|>.=1é\u0301\u0338Σ日",
    "  ",
    "'ll",
    "the",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|endof", "text|>"]


@cache
def definition(name):
    return Path(tokenizer_file(name)).read_text("utf-8")


def random_texts(fragments=FRAGMENTS):
    random = Random(1)
    return [
        "".join(random.choices(fragments, k=random.randrange(14))) for _ in range(4_000)
    ]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("memory_bytes", [0, 10**8])
def test_word_by_word_encoding_matches_full_text_encoding(name, memory_bytes):
    encoder = library_encoder(definition(name))
    encoder.memory_bytes = memory_bytes
    for texts in (
        random_texts(FRAGMENTS[:-4]),
        random_texts(),
        EDGE_CASE_TEXTS[1:],
        [""],
        [],
    ):
        assert (
            encode(encoder, texts)
            == encode(encoder, texts)
            == reference_token_ids(name, texts)
        )


def test_encodes_full_texts_when_tokenizer_can_merge_across_words():
    config = json.loads(definition(BYTE_TOKENIZER))
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = random_texts()[:300]
    expected = [tokenizer.encode(text).ids for text in texts]
    assert encode(library_encoder(json.dumps(config)), texts) == expected


def test_bpe_encoding_matches_reference_tokenizer():
    merge_table = bpe.MergeTable(json.loads(definition(BYTE_TOKENIZER)))
    unicode_sample = "a".join(
        map(chr, [*range(1, 0xD800, 7), *range(0xE000, 0x34000, 7)])
    )
    texts = [
        *random_texts(),
        *EDGE_CASE_TEXTS[1:],
        *("a" * n for n in range(20)),
        unicode_sample,
    ]
    assert list(map(merge_table.encode, texts)) == reference_token_ids(
        BYTE_TOKENIZER, texts
    )


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_rows()
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(documents(spark, rows), path, decode=True)
    reference_ids = reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, token_ids, text or "")
        for (doc_id, text), token_ids in zip(rows, reference_ids)
    ]
    assert sorted(collect_sorted_rows(encoded), key=repr) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        bpe.decode_documents(encoded, path)
    ) == collect_sorted_rows(encoded, "doc_id", "decoded")


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    encoded = bpe.encode_documents(docs, tokenizer_file(BYTE_TOKENIZER), decode=True)
    assert collect_sorted_rows(encoded, "decoded") == [("a\ufffdb",)]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    random = Random(2)
    path = tokenizer_file(BYTE_TOKENIZER)
    id_sequences = [
        random.choices([*range(400), 50_256, 60_000], k=12) for _ in range(300)
    ]
    rows = [*enumerate(id_sequences), (300, None), (301, [None, -1, 64])]
    decoded = bpe.decode_documents(
        make_df(spark, rows, "doc_id bigint, ids array<int>"), path
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_sequences, skip_special_tokens=False
    )
    assert [text for _, text in collect_sorted_rows(decoded)] == [*expected, "", "a"]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizers(spark):
    docs = documents(spark, [])
    assert bpe.encode_documents(docs, tokenizer_file(BYTE_TOKENIZER)).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(docs, tokenizer_file(WORD_TOKENIZER))
