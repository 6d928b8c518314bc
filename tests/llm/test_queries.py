"""Sample-data tests for the predefined corpus queries not covered by the operator tests."""

import re

import pytest

from marginbook.llm import queries
from tests.llm.corpus import table
from tests.llm.test_secret_scan import FINDINGS_SCHEMA


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {
        row.doc_id: row
        for row in queries.read_corpus_table(spark, folder, "documents").collect()
    }


def test_removes_duplicate_lines(spark, folder, docs):
    result = queries.deduplicated_lines(spark, folder).collect()
    lines = [
        line.strip() for row in result for line in row.text.split("\n") if line.strip()
    ]
    assert len(result) == len(docs) and sum(row.removed_lines for row in result) > 0
    assert len(lines) == len(set(lines)) == sum(row.kept_lines for row in result)


def test_detects_language_of_documents_and_pages(spark, folder, docs):
    result = queries.corpus_languages(spark, folder).collect()
    is_correct = [
        row.language == docs[row.doc_id].lang
        for row in result
        if row.doc_id is not None
    ]
    assert len(is_correct) == len(docs) and sum(is_correct) >= 0.95 * len(docs)
    assert (
        len(result) - len(is_correct)
        == queries.read_corpus_table(spark, folder, "pages").count()
    )


def test_replaces_all_email_addresses(spark, folder, docs):
    emails = {
        email
        for doc in docs.values()
        for email in re.findall(r"\S+@\w+\.\w+", doc.text)
    }
    result = queries.surrogate_documents(spark, folder).collect()
    assert emails and not [
        email for row in result for email in emails if email in row.text
    ]
    assert all(
        (row.text == docs[row.doc_id].text) == (row.n_replaced == 0) for row in result
    )
    assert len(result) == len(docs)


def test_each_secret_finding_spans_single_value(spark, folder, docs):
    result = queries.leaked_secrets(
        spark, folder, table(spark, [], FINDINGS_SCHEMA)
    ).collect()
    values = {(row.rule, docs[row.doc_id].text[row.start : row.end]) for row in result}
    assert values
    assert all(
        rule == "private_key" or [value] == value.split() for rule, value in values
    )
