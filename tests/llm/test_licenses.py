"""Tests comparing the filtered join with brute-force matching of every block and template."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from firmwatch.llm.license_templates import STANDARD_TEMPLATES, Template
from firmwatch.llm.licenses import scan_licenses
from firmwatch.llm.queries import license_findings
from tests.helpers import bag
from tests.llm.corpus import make_documents, edge_case_rows, generate_words


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_license_matches(rows, templates=STANDARD_TEMPLATES, min_percent=80):
    tokenized_templates = [
        (template, split_words(template.text)) for template in templates
    ]
    template_bigrams = [
        (template.label, set(pairwise(template_words)))
        for template, template_words in tokenized_templates
    ]
    stride = max(len(template_words) for _, template_words in tokenized_templates)
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        doc_bigrams = list(pairwise(words))
        blocks = [
            set(doc_bigrams[offset : offset + 2 * stride])
            for offset in range(0, len(words), stride)
        ]
        fuzzy_matches = [
            (label, len(bigrams & block) / len(bigrams))
            for label, bigrams in template_bigrams
            for block in blocks
            if 100 * len(bigrams & block) >= min_percent * len(bigrams)
        ]
        exact_matches = [
            (template.label, start)
            for template, template_words in tokenized_templates
            if template.base
            for start in range(len(words))
            if words[start : start + len(template_words)] == template_words
        ]
        starts = [start for _, start in exact_matches]
        start_bounds = min(starts, default=None), max(starts, default=None)
        labels = (
            ",".join(sorted({label for label, _ in matches}))
            for matches in (exact_matches, fuzzy_matches)
        )
        score = max((containment for _, containment in fuzzy_matches), default=0.0)
        expected[
            (doc_id, len(words), len(exact_matches), *start_bounds, *labels, score)
        ] += 1
    return expected


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def generate_text(num_words):
        return " ".join(rng.choices("abcdefgh", range(1, 9), k=num_words))

    templates = [
        Template(f"t{n}", generate_text(rng.randint(2, 9)), n % 2 == 0)
        for n in range(12)
    ]
    rows = [(doc_id, generate_text(rng.randint(0, 70))) for doc_id in range(150)]
    result = scan_licenses(make_documents(spark, rows), templates, percent)
    assert bag(result) == brute_force_license_matches(rows, templates, percent)


def test_detects_wrapped_and_edited_notices_without_false_positives(spark):
    edited_notice = (
        "/* Redistribution and use in source and binary forms, with or\n"
        " * without changes, are permitted provided that the following conditions are met: */"
    )
    rows = [
        (1, "The MIT\nLicense; the Apache-License, and the mit_license again."),
        (2, " ".join(generate_words(0, 100)) + " " + edited_notice),
        (3, "Please submit licenses to the general public"),
        (4, "license"),
    ]
    assert bag(scan_licenses(make_documents(spark, rows)).drop("n_words")) == Counter(
        [
            (1, 3, 1, 8, "apache,mit", "apache,mit", 1.0),
            (2, 0, None, None, "", "bsd", 0.9),
            (3, 0, None, None, "", "", 0.0),
            (4, 0, None, None, "", "", 0.0),
        ]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows() + [(None, "mit license"), *[(4, "mit license " * 500)] * 2]
    assert bag(
        scan_licenses(make_documents(spark, rows))
    ) == brute_force_license_matches(rows)
    assert not scan_licenses(make_documents(spark, [])).collect()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents(spark, []), [Template("x", "unlicense")])


def test_sample_findings_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.01/documents.parquet").to_pydict()
    expected = brute_force_license_matches(zip(table["doc_id"], table["text"]))
    assert bag(license_findings(spark, f"{data_dir}/sf0.01")) == expected
