"""License spans against a plain search, on small texts made up for these tests."""

import random
import re

import pytest

from basketry.llm import licenses

SCHEMA = "doc_id long, text string, label string, row string, start int, hash long"
NOTICE = next(text for text, label in licenses.NOTICES.items() if label == "mit")


def found(spark, texts, **how):
    docs = spark.createDataFrame([(i, t, "x", "x", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(licenses.license_spans(docs.repartition(3), **how).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return rows


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["under", "the", "MIT", "License", "apache", "license,", "Version", "2", "CC", "BY-NC", "é", "K", "4.0", "\x7f", "-"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "cc", "cc by nc", "CC BY-NC cc by nc", "under the MIT license " * 3000, "word " * 9000 + "cc-by-nc"]
    for text, row in zip(texts, found(spark, texts), strict=True):
        own = plain_words(text)
        want = sorted(
            (label, i, i + len(phrase))
            for phrase, label in ((p.lower().split(), label) for p, label in licenses.PHRASES.items())
            for i in range(len(own))
            if own[i : i + len(phrase)] == phrase
        )
        assert row.n_words == len(own)
        assert sorted((s.label, s.start, s.stop) for s in row.spans if s.phrase) == want


@pytest.mark.parametrize(
    "change, share",
    [
        (lambda w: w, 1.0),
        (lambda w: w[:12] + ["newly", "added"] + w[12:], 1.0),  # the rest lies on a diagonal nearby
        (lambda w: w[:15] + w[16:], 0.96),
        (lambda w: w[:8], None),
        (lambda w: [x for i, x in enumerate(w) if i % 3], None),
    ],
)
def test_long_notices_may_differ_in_a_few_words(spark, change, share):
    words = change(NOTICE.split())
    (row,) = found(spark, ["some text before " + " ".join(words) + " and after"])
    assert [s.label for s in row.spans] == ([] if share is None else ["mit"])
    if share:
        assert row.spans[0].share == pytest.approx(share, abs=0.01)
        assert (row.spans[0].start, row.spans[0].stop) == (3, 3 + len(words))


def test_own_templates_and_an_empty_table(spark):
    (row,) = found(spark, ["All Rights Reserved by Acme"], phrases={"all rights reserved": "closed"}, notices={})
    assert [(s.label, s.start, s.stop) for s in row.spans] == [("closed", 0, 3)]
    assert licenses.license_spans(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        licenses.template_runs(spark, {"mit license": "mit"}, {}, 3)
