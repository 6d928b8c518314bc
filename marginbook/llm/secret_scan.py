"""Detect credentials in text, using a random forest to filter out false positives.

High-recall regexes find candidates. Features cover each candidate's length, character class
transitions, dictionary word coverage, document path and surrounding words. A forest trained on
reviewed findings then scores it. The trees are compiled to ``CASE`` expressions, so a scan runs
entirely in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.rows import evaluate_once, unpack_row, pack_row
from marginbook.llm.tasks import settled, materialize

# Key prefixes used by well-known providers.
PROVIDER_PREFIX_PATTERN = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|eyJ)"
)
TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
PROVIDER_KEY_PATTERN = rf"{PROVIDER_PREFIX_PATTERN}{TOKEN_CHAR_PATTERN}{{12,}}+(?:\.{TOKEN_CHAR_PATTERN}{{8,}}+){{0,2}}"
LONG_TOKEN_PATTERN = (
    rf"(?={TOKEN_CHAR_PATTERN}{{20}})(?=[A-Za-z+/_-]*+\d){TOKEN_CHAR_PATTERN}++={{0,2}}"
)
ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,16}["']?"""
NOT_URL_PATTERN = r"(?!//|\d{2,5}/|[A-Za-z0-9+:]{2,24}://)"
ASSIGNED_VALUE_PATTERN = (
    rf"""(?<={ASSIGNMENT_PATTERN})(?=[^\s"',;]{{0,63}}?[\d_$!@#%&*])[^\s"',;]{{8,}}+"""
)
# A value assigned to one of these names may be a secret even if it contains only letters.
SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|passphrase|pwd|pass|secret|token|key)["']?[ \t]{0,16}"""
)
NAMED_VALUE_PATTERN = rf"""(?<={ASSIGNMENT_PATTERN})(?<={SECRET_NAME_PATTERN}{ASSIGNMENT_PATTERN})[^\s"',;]{{8,}}+"""
URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]++(?=@)"
PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
CANDIDATE_PATTERN = (
    rf"(?<!{TOKEN_CHAR_PATTERN})(?=\S{{8}})(?:{PRIVATE_KEY_PATTERN}|{URL_PASSWORD_PATTERN}|{PROVIDER_KEY_PATTERN}"
    rf"|(?<!\w ){NOT_URL_PATTERN}(?:{ASSIGNED_VALUE_PATTERN}|{NAMED_VALUE_PATTERN})|{LONG_TOKEN_PATTERN})"
)
CONTEXT_CHARS = 48
URL_USER_PREFIX_PATTERN = r"://[^\s/:@]*:$"

# Words that commonly appear in identifiers and placeholders.
DICTIONARY = tuple(
    "access account admin api app auth base build cache change client code config connection"
    " create data default demo dummy enable env error example fake file get handler here host http"
    " index insert item key list local main manager message mode name none null number option"
    " password path placeholder process public read redacted release replace report request"
    " response sample secret server service session set setting string system table test text"
    " time todo token type update user value version xxx your".split()
)
# These key types are identifiers or public values, not credentials.
NON_SECRET_KEY_PATTERN = (
    "(?:cache|foreign|idempotency|object|partition|primary|public|row|sort)"
)
# Keywords that indicate the purpose of a nearby value or of a file.
CONTEXT_PATTERNS = {
    "credential": rf"pass|pwd|secret|token|(?<!{NON_SECRET_KEY_PATTERN}_?)key|credential|auth|bearer",
    "checksum": r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|integrity|\bid|_id",
    "lookup": f"{NON_SECRET_KEY_PATTERN}_?key",
    "example": "example|sample|dummy|fake|placeholder",
}
PATH_PATTERNS = {
    "sample": r"test|spec|fixture|mock|example|sample|docs?/|\.md$",
    "generated": r"lock|\.sum$|vendor/|node_modules/|\.min\.",
    "settings": r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.properties$",
}


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest: one SQL expression per tree, and the dictionary its features use."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def scored(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify a candidate as a secret."""
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda a, b: a + b
        )
        features = materialize(
            _extract_features(findings, self.dictionary), "secret-features"
        )
        scored = features.withColumn("score", evaluate_once(votes / len(self.trees)))
        return unpack_row(scored, score=F.col("score"))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the candidate credentials that the forest scores at or above ``min_score``.

    Each finding has ``doc_id``, ``path``, the character offsets ``start`` and ``end``, the matching
    ``rule`` and a ``score``, but not the secret itself. ``path`` names a column of file names or
    sources. Null paths are treated as empty, and null and empty texts produce no findings. Every
    row is scanned in full, regardless of its length or of null or duplicate ids. Other columns are
    ignored. Empty input produces empty output.
    """
    rules = {
        "private_key": PRIVATE_KEY_PATTERN,
        "provider_key": PROVIDER_KEY_PATTERN,
        "long_token": LONG_TOKEN_PATTERN,
    }
    rule_cases = [
        F.when(F.col("value").rlike(f"^{rules[name]}$"), name) for name in rules
    ]
    url_password_case = F.when(
        F.col("before").rlike(URL_USER_PREFIX_PATTERN), "url_password"
    )
    rule = F.coalesce(url_password_case, *rule_cases, F.lit("assigned_value")).alias(
        "rule"
    )

    def build_findings() -> DataFrame:
        secrets = forest.scored(find_candidates(docs, path)).where(
            F.col("score") >= min_score
        )
        return secrets.select("doc_id", "path", "start", "end", rule, "score")

    # Intermediate tables contain the raw secrets and must be deleted when the scan finishes.
    return settled(build_findings, "secret-findings")


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Extract all candidate credentials, in the schema used for labeling findings.

    The columns are ``doc_id``, ``path``, ``start``, ``end``, the ``value``, and the text ``before``
    and ``after`` it.
    """
    rows = docs.select(
        "doc_id", (F.col(path) if path else F.lit("")).alias("path"), "text"
    )
    values = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)

    def add_context(value: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        return F.struct(
            index.alias("place"),
            (F.length(before) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    matches = materialize(
        rows.withColumn("values", evaluate_once(values))
        .where(F.size("values") > 0)
        .withColumn("gaps", evaluate_once(F.split("text", CANDIDATE_PATTERN)))
        .select(
            "doc_id", "path", F.transform("values", add_context).alias("candidates")
        )
        .withColumn("serial", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    end = F.sum("advance").over(Window.partitionBy("serial").orderBy("place"))
    span = (end - F.length("value")).alias("start"), end.alias("end")
    candidates = matches.select("doc_id", "path", "serial", F.inline("candidates"))
    return candidates.select("doc_id", "path", *span, "value", "before", "after")


def train_secret_forest(
    labeled_findings: DataFrame,
    max_rows: int = 20_000,
    trees: int = 31,
    max_depth: int = 7,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train a forest on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Training uses a hash-based sample of at most ``max_rows`` distinct findings. Rows with a null
    value or label are ignored. With no training data, the forest accepts every candidate.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_findings = (
        labeled_findings.select(columns)
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample = materialize(
        valid_findings.orderBy(F.xxhash64(*columns)).limit(max_rows), "secret-sample"
    )
    if sample.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    features = _extract_features(sample, dictionary)
    feature_names = features.drop("row").columns
    label = F.col("row.is_secret").cast("double").alias("label")
    examples = materialize(features.select(*feature_names, label), "secret-examples")
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=1,
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    model = classifier.fit(assembler.transform(examples))
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in model.trees
    )
    return SecretForest(tuple(tree_exprs), tuple(dictionary))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile the subtree starting at the next line of a tree's debug string to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    right_sql = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN {feature_names[int(feature_index)]} <= {threshold}D THEN {left_sql} ELSE {right_sql} END"


def _extract_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Return the feature columns for each finding, with the input packed into a ``row`` struct."""
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))
    before, after, path = (
        F.lower(F.coalesce(c, F.lit(""))) for c in ("before", "after", "path")
    )
    preceding_word = F.regexp_extract(before, r"(\w*)\W*$", 1)
    word_pattern = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "value_length": length,
        "digit_share": match_rate(r"\d"),
        "upper_share": match_rate("[A-Z]"),
        "hex_share": match_rate("[0-9a-f]"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "symbol_changes": match_rate(r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), word_pattern, "")) / length,
        "provider_format": value.rlike(
            f"^(?:{PROVIDER_PREFIX_PATTERN}|{PRIVATE_KEY_PATTERN})"
        ),
        "assigned": before.rlike(f"{ASSIGNMENT_PATTERN}$"),
        "in_address": before.rlike(URL_USER_PREFIX_PATTERN),
        **{
            f"after_{kind}_word": preceding_word.rlike(CONTEXT_PATTERNS[kind])
            for kind in CONTEXT_PATTERNS
        },
        **{
            f"near_{kind}_word": F.concat_ws(" ", before, after).rlike(
                CONTEXT_PATTERNS[kind]
            )
            for kind in CONTEXT_PATTERNS
        },
        **{
            f"in_{kind}_path": path.rlike(PATH_PATTERNS[kind]) for kind in PATH_PATTERNS
        },
    }
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    return findings.select(pack_row(), *feature_cols)
