"""Null and shared ids, and columns with names that operators use, on rows made up for these tests."""

import pytest

from basketry.llm import language, url_lists


@pytest.mark.parametrize("doc_id", [None, 0])
def test_documents_without_ids_of_their_own_are_drawn_one_by_one(spark, doc_id):
    """The shared id is one whose rows are not held out."""
    words = {"en": "the house and the river were quiet that evening", "de": "das Haus und der Fluss waren an jenem Abend still"}
    rows = [(doc_id, f"{text} {i}", lang, "s") for i in range(1500) for lang, text in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language.keep_known_languages(docs).count() > 0.95 * len(rows)


def test_captures_may_have_a_column_named_best(spark):
    changes = spark.sql("select 'bad.org' as entry, 'block' as action, timestamp'2020-01-01' as at, true as listed")
    captures = spark.sql("select 'http://bad.org/a' as url, timestamp'2021-01-01' as fetched_at, 1 as best")
    (row,) = url_lists.filter_captures(captures, changes).collect()
    assert (row.best, row.url) == (1, "http://bad.org/a") and row.asDict().keys() >= {"blocked", "entry", "since"}
