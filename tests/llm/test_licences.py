import re
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from newsdesk.llm.licence_templates import TEMPLATES, read_templates
from newsdesk.llm.licences import TemplateSet, scan_licences
from newsdesk.llm.words import hash_ngrams, hash_words
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows

STANDARD_TEMPLATES = TemplateSet(TEMPLATES, 0.8)


def bigrams(text):
    return set(pairwise(re.findall("[a-z0-9]+", text.lower())))


def dice_coefficient(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def scan(*texts, templates=STANDARD_TEMPLATES):
    matches_per_text = templates.scan(pa.array(texts)).to_pylist()
    return [
        [tuple(match.values()) for match in matches] for matches in matches_per_text
    ]


def candidates(text):
    candidates_per_text = STANDARD_TEMPLATES.candidates(
        *hash_ngrams(*hash_words(pa.array([text])), (0, 1))
    )
    return [
        (template.licence, len(template.bigrams)) for template in candidates_per_text[0]
    ]


def test_detects_every_template_embedded_in_other_text():
    filler = random_text(Random(1), 300, "qxz")
    actual = scan(*(f"{filler}\n# {text.upper()} {filler}" for _, text in TEMPLATES))
    assert actual == [
        [(licence, 1.0, 2, 2 + text.count("\n"))] for licence, text in TEMPLATES
    ]


def test_size_bounds_prune_most_templates_without_false_negatives():
    random = Random(2)
    bigram_sets = [(licence, bigrams(text)) for licence, text in TEMPLATES]
    for _, text in TEMPLATES * 3:
        words = text.split()
        passage = " ".join(words[random.randrange(len(words) // 3 + 1) :]) + " zz" * 2
        passage_bigrams = bigrams(passage)
        expected = {
            (licence, len(template))
            for licence, template in bigram_sets
            if dice_coefficient(passage_bigrams, template) >= 0.8
        }
        assert expected <= set(candidates(passage))
    assert len(candidates(TEMPLATES[0][1])) < len(TEMPLATES) / 10
    assert not candidates(
        "The cat sat under the table, in the shade of the house, free of charge."
    )


@pytest.mark.parametrize("every", [4, 8, 12, 40])
def test_reworded_licence_score_matches_brute_force_search(every):
    licence, text = TEMPLATES[0]
    words = text.split()
    replaced_indices = range(3, len(words) - 2, every)
    reworded = " ".join(
        f"zz{n}" if n in replaced_indices else word for n, word in enumerate(words)
    )
    template = bigrams(text)
    pairs = list(pairwise(re.findall("[a-z0-9]+", reworded.lower())))
    passages = (
        set(pairs[start:end]) for start, end in combinations(range(len(pairs) + 1), 2)
    )
    scores = [
        (dice_coefficient(passage, template), len(passage & template))
        for passage in passages
    ]
    best_match = sorted(
        (score * overlap, score) for score, overlap in scores if score >= 0.8
    )[-1:]
    assert scan(reworded) == [
        [(licence, pytest.approx(score), 1, 1) for _, score in best_match]
    ]
    assert bool(best_match) == (every >= 12)


def test_reports_adjacent_notices_and_ignores_incidental_mentions():
    notices = "All rights reserved.\nReleased under the MIT License\n\nLicensed under CC BY-NC 4.0"
    mention = "She studied at MIT and has a license to drive; all rights and wrongs are reserved."
    assert scan(notices, mention) == [
        [
            ("CC-BY-NC-4.0", 1, 4, 4),
            ("MIT", 1, 2, 2),
            ("LicenseRef-All-Rights-Reserved", 1, 1, 1),
        ],
        [],
    ]


def test_boilerplate_alone_matches_no_licence():
    texts = [
        "Food was distributed under the new scheme.",
        "This work is licensed under the Zlib License.",
        "SPDX-License-Identifier: EUPL-1.2",
    ]
    assert scan(*texts, "Distributed under the GPLv3") == [
        [],
        [],
        [],
        [("GPL-3.0", 1, 1, 1)],
    ]


@pytest.mark.parametrize(
    ("kind", "version", "licence"),
    [
        ("Library", "2", "LGPL-2.0"),
        ("Lesser", "2.1", "LGPL-2.1"),
        ("Lesser", "3", "LGPL-3.0"),
    ],
)
def test_distinguishes_licence_versions(kind, version, licence):
    header = f"""/* Frobnicator is free software; you can redistribute it and/or modify it under
     * the terms of the GNU {kind} General Public License as published by the Free Software
     * Foundation; either version {version} of the License, or (at your option) any later version.
     * Frobnicator is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
     * without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    assert [match[0] for match in scan(header)[0]] == [licence]


def test_detects_edited_copies_of_full_licences_loaded_from_directory(tmp_path):
    random = Random(3)
    lines_by_licence = {
        name: [random_text(random, 10) for _ in range(600)]
        for name in ("Long-1.0", "Long-2.0")
    }
    for name, lines in lines_by_licence.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(lines))
    edited = "\n".join(
        "zz" if n % 20 == 9 else line
        for n, line in enumerate(lines_by_licence["Long-2.0"])
    )
    score = dice_coefficient(
        bigrams(edited), bigrams(" ".join(lines_by_licence["Long-2.0"]))
    )
    templates = TemplateSet([*TEMPLATES, *read_templates(tmp_path)], 0.8)
    assert scan(f"zzz\n{edited}\nzzz", templates=templates) == [
        [("Long-2.0", score, 2, 601)]
    ]


def test_breaks_ties_by_name_and_ignores_too_short_templates():
    template_texts = [
        ("b", "free to share"),
        ("a", "Free to share!"),
        ("c", "free"),
        ("d", ""),
    ]
    custom_templates = TemplateSet(template_texts, 1)
    assert scan("free to share", "free", templates=custom_templates) == [
        [("a", 1, 1, 1)],
        [],
    ]
    assert scan("free to share", templates=TemplateSet([], 0.8)) == [[]]


def test_returns_one_row_per_edge_case_row(spark):
    trailing_notice_row = (20, "filler\n" * 200_000 + "Released under the MIT License")
    actual = collect_sorted_rows(
        scan_licences(
            documents(
                spark, [*edge_case_rows(), trailing_notice_row, trailing_notice_row]
            )
        )
    )
    match = {
        "licence": "MIT",
        "score": 1.0,
        "first_line": 200_001,
        "last_line": 200_001,
    }
    assert actual[-2:] == [(20, "MIT", 1.0, [match])] * 2
    assert [row[1:] for row in actual[:-2]] == [(None, None, [])] * len(
        edge_case_rows()
    )
    assert scan_licences(documents(spark, [])).isEmpty()
