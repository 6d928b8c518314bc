"""Tests for secret scanning. All keys and passwords are random or synthetic values."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier

from marginbook.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    scan_secrets,
    train_secret_forest,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import collect, random_text, table

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FILES_SCHEMA = "doc_id long, text string, file string"


def random_secret(rng: random.Random) -> str:
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    return "7" + "".join(rng.choices(alphabet, k=rng.randint(20, 44)))


def reviewed_findings(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        assignment = rng.choice(["password=", 'token = "', "api_key: "])
        prefix, value, path, is_secret = rng.choice(
            [
                *[
                    (
                        assignment,
                        random_secret(rng),
                        rng.choice(["app.py", ".env", None]),
                        True,
                    )
                ]
                * 2,
                (assignment, random_secret(rng), "tests/fixtures.py", False),
                (assignment, "_".join(rng.sample(DICTIONARY, 4)), "app.py", False),
                (
                    rng.choice(["commit ", "sha256="]),
                    random_secret(rng),
                    "app.py",
                    False,
                ),
            ]
        )
        rows.append(
            (
                value,
                f"{random_text(rng, 3)} {prefix}",
                random_text(rng, 3),
                path,
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    rows = reviewed_findings(17, 900)
    mislabelled = [(*row[:-1], not row[-1]) for row in reviewed_findings(18, 30)]
    invalid_rows = [(None, "", "", "", True), ("x", None, None, None, None)]
    return train_secret_forest(
        table(spark, rows + mislabelled + invalid_rows, FINDINGS_SCHEMA), max_rows=800
    )


def test_accuracy_on_held_out_findings(spark, forest):
    scored = collect(
        forest.scored(table(spark, reviewed_findings(19, 500), FINDINGS_SCHEMA))
    )
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 490


def test_filters_false_positives_and_handles_edge_case_rows(spark, forest):
    rng = random.Random(20)
    key = random_secret(rng)
    digest = random_secret(rng)
    long_text = random_text(rng, 100_000) + "x" * 100_000
    text = f'語 commit {digest} then password=your_password_goes_here and token = "{key}" follow'
    rows = [
        *[(1, text, "app.py")] * 2,
        (2, text, "tests/fixtures.py"),
        *[(3, None, None), (4, "", ""), (None, f"{long_text} password={key}", None)],
    ]
    docs = table(spark, rows, FILES_SCHEMA)
    values = [
        row.value for row in sorted(find_candidates(docs.where("doc_id = 2")).collect())
    ]
    assert values == [digest, "your_password_goes_here", key]

    findings_df = scan_secrets(docs, forest, path="file")
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(findings_df))
    starts = [(1, text.index(key)), (1, text.index(key)), (None, len(long_text) + 10)]
    assert_rows_equal(
        findings_df.select("doc_id", "start", "end"),
        [(n, start, start + len(key)) for n, start in starts],
    )


def test_extracts_exact_candidate_values(spark):
    cases = {
        "password = correcthorsebattery": ["correcthorsebattery"],
        '"API_KEY":   "QwErTyUiOpAsDfGh"': ["QwErTyUiOpAsDfGh"],
        "url=postgres://app_1:s3cr:t@db.example.com:5432/shop": ["s3cr:t"],
        "title: Somethinglong, see https://example.com/a": [],
    }
    candidates_df = find_candidates(table(spark, list(enumerate(cases)))).select(
        "doc_id", "value"
    )
    assert_rows_equal(
        candidates_df,
        [(n, value) for n, values in enumerate(cases.values()) for value in values],
    )


def test_compiled_trees_match_fitted_tree_predictions(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    captured = []

    def spy_fit(classifier, training_df):
        captured.extend([training_df, original_fit(classifier, training_df)])
        return captured[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    findings = enumerate(reviewed_findings(21, 300))
    noisy_rows = [(*row[:-1], row[-1] != (n % 7 == 0)) for n, row in findings]
    forest = train_secret_forest(table(spark, noisy_rows, FINDINGS_SCHEMA), trees=3)
    training_df, model = captured
    for tree, tree_sql in zip(model.trees, forest.trees, strict=True):
        assert tree.depth > 3
        assert tree.transform(training_df).where(f"prediction != {tree_sql}").isEmpty()


def test_handles_empty_input_and_empty_training_set(spark, forest):
    assert scan_secrets(table(spark, []), forest).collect() == []
    untrained_forest = train_secret_forest(table(spark, [], FINDINGS_SCHEMA))
    text = "AKIA" + "X" * 16 + " pwd=hunter_22 -----BEGIN PRIVATE KEY-----\nAAAA"
    rules_df = scan_secrets(table(spark, [(1, text)]), untrained_forest).select("rule")
    assert_rows_equal(
        rules_df, [("provider_key",), ("assigned_value",), ("private_key",)]
    )
