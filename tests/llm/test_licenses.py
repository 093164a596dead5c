"""Tests for license scanning: parity with a brute-force word search and fuzzy matching of edited notices."""

import random
import re

import pytest

from reelrank.llm.license_templates import NOTICE_TEMPLATES, Template
from reelrank.llm.licenses import license_labels, scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_scan(doc_id: int, text: str | None) -> tuple:
    words = reference_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if word in phrase
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_brute_force_and_identifies_licenses(spark, sample, tmp_path):
    injected_texts = {
        -1: "CC_BY cc\nby, cc cc by-NC",
        -2: "all rights all rights reserved reserved; general public licenses; éall rights reserved",
        -3: "Released under the MIT License.",
        -4: "all rights",
        -5: "reserved",
        -6: None,
    }
    texts = injected_texts | {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample)
    }
    make_documents(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = rows(license_labels(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in result], [reference_scan(*item) for item in texts.items()]
    )
    expected_licenses = [
        ("", 0.0),
        ("", 0.0),
        ("", 0.0),
        ("mit", 1.0),
        ("reserved", 1.0),
        ("cc-by,cc-by-nc", 1.0),
    ]
    assert [row[6:] for row in result[:6]] == expected_licenses


def test_matches_notices_within_edit_tolerance(spark):
    rng, texts, expected = random.Random(0), [], []
    for template_index, template in list(enumerate(NOTICE_TEMPLATES)) * 8:
        words = reference_words(template.text)
        n_words = len(words)
        for _ in range(n_edits := int(n_words * template.tolerance)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["zzz"], ["zzz", words[position]]]
            )
        texts.append(f"{generate_text(1, 50)} {' '.join(words)} {generate_text(2, 9)}")
        expected.append((template_index, n_edits, 1 - n_edits / n_words))
    scanned = rows(
        scan_licenses(make_documents(spark, enumerate(texts)), NOTICE_TEMPLATES)
    )
    for (_, _, matches), (template_index, n_edits, min_similarity) in zip(
        scanned, expected, strict=True
    ):
        ((start, _, template, _, similarity),) = matches
        assert (
            template == template_index
            and abs(start - 50) <= n_edits
            and similarity >= min_similarity
        )


def test_rejects_partial_matches_and_separates_adjacent_notices(spark):
    notice = generate_text(1, 30)
    partial_notice = " ".join(notice.split()[:15]) + " " + generate_text(2, 15)
    scanned = scan_licenses(
        make_documents(spark, [(1, partial_notice), (2, f"{notice} {notice}")]),
        [Template("own", notice, 0.2)],
    )
    assert rows(scanned) == [
        (1, 30, ()),
        (2, 60, ((0, 30, 0, "own", 1.0), (30, 30, 0, "own", 1.0))),
    ]


@pytest.mark.parametrize(
    "template", [Template("none", "..."), Template("loose", generate_text(1, 10), 0.4)]
)
def test_rejects_empty_or_overly_tolerant_templates(spark, template):
    with pytest.raises(ValueError, match="empty, or so tolerant"):
        scan_licenses(make_documents(spark, []), [template])


def test_handles_edge_case_rows(spark):
    licensed_rows = [
        (6, "CC BY"),
        (6, "CC BY"),
        (None, "x cc by"),
        (4, f"{LONG_TEXT} cc by"),
    ]
    scanned = scan_licenses(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS + licensed_rows))
    )
    expected = [reference_scan(*row[:2]) for row in EDGE_CASE_ROWS + licensed_rows]
    assert_same_rows(
        scanned.selectExpr("doc_id", "n_words", "size(matches)"),
        [row[:3] for row in expected],
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()
