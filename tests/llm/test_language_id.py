"""Test language identification: held-out accuracy and the weighting of each signal."""

import random

import numpy as np
import pytest

from marginbook.llm import language_id
from marginbook.llm.language_id import identify_languages, extract_page_features
from marginbook.llm.language_model import train_language_model
from marginbook.llm.queries import read_corpus_table
from marginbook.llm.words import TextBatch
from tests.compare import assert_rows_equal
from tests.llm.corpus import collect, random_text, table

LABELLED = "text string, lang string"
PAGES = "doc_id long, text string, url string, tag string"
# Two synthetic languages with disjoint alphabets, apart from one shared word.
GERMAN, FRENCH = (
    random_text(random.Random(16), 300, letters) for letters in ("abcde", "fghij")
)
AMBIGUOUS_TEXT = "stop stop stop"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{GERMAN} {AMBIGUOUS_TEXT}", "de"),
        (f"{FRENCH} {AMBIGUOUS_TEXT}", "fr"),
        (None, "it"),
        ("x", None),
    ]
    return train_language_model(table(spark, rows, LABELLED))


def test_accuracy_on_held_out_documents(spark, data_root):
    docs_df = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    trained_model = train_language_model(
        docs_df.where("doc_id % 2 = 0"), rows_per_language=100
    )
    predictions = identify_languages(
        docs_df.where("doc_id % 2 = 1"), trained_model, "source"
    ).collect()
    assert sum(
        row.accepted and row.language == row.lang for row in predictions
    ) >= 0.97 * len(predictions)


def test_url_and_tag_priors_decide_only_ambiguous_texts(spark, model):
    background_rows = [
        *[(None, GERMAN, "https://a.one.example/", None)] * 30,
        *[(None, FRENCH, "https://a.two.example/", None)] * 30,
        *[(None, GERMAN, "https://b.two.example/", None)] * 12,
        *[(None, FRENCH, "https://b.one.example/", None)] * 12,
    ]
    cases = [
        ("de", AMBIGUOUS_TEXT, "http://new.test/", "DE-at"),
        ("fr", AMBIGUOUS_TEXT, "http://new.invalid/", "fr"),
        ("de", AMBIGUOUS_TEXT, "http://example.at/", None),
        ("fr", AMBIGUOUS_TEXT, "http://example.fr/", "tlh"),
        ("de", AMBIGUOUS_TEXT, "HTTP://user@www.B.two.example:80/x", None),
        ("fr", AMBIGUOUS_TEXT, "https://b.one.example/", None),
        ("de", AMBIGUOUS_TEXT, "https://unseen.one.example/", None),
        ("fr", AMBIGUOUS_TEXT, "https://unseen.two.example/", None),
        ("fr", FRENCH, "https://a.one.example/", "de"),
    ]
    docs_df = table(
        spark,
        [*background_rows, *[(n, *case[1:]) for n, case in enumerate(cases)]],
        PAGES,
    )
    predictions_df = identify_languages(docs_df, model, "url", "tag").where(
        "doc_id IS NOT NULL"
    )
    assert [row.language for row in sorted(collect(predictions_df))] == [
        case[0] for case in cases
    ]


def test_posteriors_match_numpy_reference(spark, model):
    rng = random.Random(18)
    hosts = [
        (tld, domain, subdomain)
        for tld in ("de", "fr", "org")
        for domain in "xy"
        for subdomain in "ab"
    ]
    texts = [GERMAN[:9], FRENCH[:9], AMBIGUOUS_TEXT, FRENCH]
    tags = [None, "de", "fr"]
    cases = [
        (rng.choice(texts), rng.choice(hosts), rng.choice(tags)) for _ in range(80)
    ]
    labels, doc_probs = np.array(model.hypotheses), []
    for text, host, tag in cases:
        odds = np.exp(model.log_likelihoods(TextBatch([text])).to_pylist()[0])
        odds *= np.where(labels == tag, language_id.DECLARATION_ODDS, 1)
        odds *= np.where(labels == host[0], language_id.SUFFIX_ODDS, 1)
        doc_probs.append(odds / odds.sum())

    expected = []
    for doc_id, (_, host, _) in enumerate(cases):
        level_sums = [
            sum(p for p, c in zip(doc_probs, cases) if c[1][:n] == host[:n])
            for n in range(4)
        ]
        prior = np.full(3, 1 / 3)
        for parent_sum, child_sum in zip(
            level_sums, [*level_sums[1:], doc_probs[doc_id]]
        ):
            prior = parent_sum - child_sum + language_id.PRIOR_DOCUMENTS * prior
            prior /= prior.sum()
        odds = prior * doc_probs[doc_id]
        expected.append((doc_id, labels[odds.argmax()], float(odds.max() / odds.sum())))
    format_url = "http://{2}.site{1}.{0}/".format
    rows = [
        (n, text, format_url(*host), tag) for n, (text, host, tag) in enumerate(cases)
    ]
    predictions_df = identify_languages(
        table(spark, rows, PAGES), model, "url", "tag", keep_text=False
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "language", "confidence"), expected
    )


def test_breaks_ties_by_language_order_and_overwrites_existing_columns(spark):
    tied_model = train_language_model(
        table(spark, [(GERMAN, "nl"), (GERMAN, "de")], LABELLED)
    )
    docs_df = table(spark, [(GERMAN, "old")], "text string, Language string")
    [row] = collect(identify_languages(docs_df, tied_model))
    assert row[:2] == (GERMAN, "de") and row.confidence == pytest.approx(0.5)


def test_learns_every_labelled_language(spark):
    rng = random.Random(17)
    alphabets = ["".join(chr(0x4E00 + 3 * n + k) for k in range(3)) for n in range(205)]
    docs_df = table(
        spark,
        [(random_text(rng, 40, a), f"x{n}") for n, a in enumerate(alphabets)],
        LABELLED,
    )
    predictions = identify_languages(
        docs_df, train_language_model(docs_df), keep_text=False
    ).collect()
    assert [row.accepted and row.language == row.lang for row in predictions] == [
        True
    ] * 205


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 34!",
        "совсем другой язык",
        AMBIGUOUS_TEXT,
        FRENCH,
        GERMAN * 1000,
    ]
    docs_df = table(
        spark, [(n, text, None, None) for n, text in enumerate(texts)], PAGES
    )
    predictions = sorted(
        collect(identify_languages(docs_df, model, "url", "tag", wanted=["de"]))
    )
    assert model.languages == ("de", "fr")
    assert [row.accepted for row in predictions] == [False] * 6 + [True]
    assert [round(row.confidence, 1) for row in predictions] == [0, 0, 0, 1, 0.5, 1, 1]
    assert [row.language for row in predictions if row.text != AMBIGUOUS_TEXT] == [
        "und"
    ] * 4 + ["fr", "de"]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    empty_model = train_language_model(table(spark, [], LABELLED))
    predictions_df = identify_languages(table(spark, [(1, GERMAN)]), empty_model)
    assert_rows_equal(predictions_df.select("language", "accepted"), [("und", False)])


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        ('<HTML xml:lang="de-CH"><script>a="</p>"</script><!-- <b> -->one&amp;<p>two',),
        ("<meta http-equiv=Content-Language content=fr>1 < 2<style>never closed",),
        (None,),
    ]
    features = extract_page_features(table(spark, pages, "html string")).collect()
    assert [(row.text and row.text.split(), row.declared) for row in features] == [
        (["one", "two"], "de"),
        (["1", "<", "2"], "fr"),
        (None, None),
    ]
