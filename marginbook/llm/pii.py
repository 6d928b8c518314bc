"""Pseudonymize PII with realistic surrogates, using only Spark SQL.

Mentions of email and IP addresses, payment cards, bank accounts, social security and phone numbers
and personal names are normalized to entities, so ``+1 (212) 555-0100`` and ``212-555-0100`` are
the same entity. Each entity gets a surrogate of the same type, generated from a keyed hash. A
surrogate that collides with a real entity in the corpus, or with another entity's surrogate, is
regenerated, so the mapping is one-to-one. Surrogates are formatted to match each original mention.

Each word of a name is a separate entity. Listed given names and initials form closed sets, so they
are replaced using a keyed permutation within each gender and script.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.frames import (
    prefilter_by_keys,
    add_stage_boundary,
    split_by_prefilter,
    union_by_name,
)
from marginbook.llm.person_names import HAN_NAMES, PARTICLES, SCRIPTS, HanNames, Script
from marginbook.llm.rows import evaluate_once, unpack_row, pack_row
from marginbook.llm.tasks import settled, materialize

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}+"
HAN = "[一-鿿々]"
# Identifier formats. The first matching pattern determines a mention's kind.
NUMBER_PATTERNS = {
    "ipv4": rf"(?:{OCTET}\.){{3}}{OCTET}",
    "card": r"\d{16}|3\d{14}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[.-])\d{3,4}[ .-]\d{4}"
    r"|\+\d(?:[ -]?\d){7,13}|(?<!\d )(?:\d{3} \d{3}|0\d{1,3} \d{3,4}) \d{4}(?! \d)",
}
CODE_PATTERNS = {
    "ipv6": rf"(?={HEXTET}:)(?=[A-Fa-f:]*+\d)"
    rf"(?:(?:{HEXTET}:){{7}}{HEXTET}|(?:{HEXTET}:){{1,6}}(?::{HEXTET}){{1,6}})",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
}
HAN_FAMILY_NAME_PATTERN = "|".join(
    name for names in HAN_NAMES for name in names.family_names.split()
)
# The trailing digits identify a phone number, with or without country code and trunk prefix.
SUBSCRIBER_DIGITS = 9
MAX_SURROGATE_ATTEMPTS = 24
ENTITY_COLUMNS = ["kind", "entity"]
SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"


def replace_pii(
    docs: DataFrame, key: str, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and ``replaced`` columns.

    ``replaced`` lists each mention's ``kind``, and its ``start`` and ``end`` as character offsets
    into the original text; ``n_replaced`` counts them. Original values are never returned, and the
    intermediate tables that held them are deleted. Query plans expose a value derived from ``key``,
    so protect them like the input.

    A name is a sequence of capitalized words and initials that starts at a title or a known name.
    Known names are the listed ones, plus any that appear in the corpus after a title or in a
    ``first.last`` email address; no other names are detected. Once a name is detected in a text,
    each of its words is replaced throughout that text. The same ``key`` yields the same surrogates
    in every run, except where a collision forces a retry. Raises ``ValueError`` if a format has too
    few possible values to keep its entities distinct.

    ``docs`` is read several times and must return the same texts each time. Null and duplicate ids
    are allowed. Null and empty texts are left unchanged, and long texts are processed in full.
    Output columns overwrite input columns of the same name. Empty input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = docs.select(pack_row(), F.unhex(F.sha2("text", 256)).alias("text_key"))
    texts = rows.select("text_key", "row.text")
    pseudonymized = settled(
        partial(_pseudonymize_texts, texts, _PiiExpressions(key, scripts)),
        "surrogate-texts",
    )
    candidates, unaffected = split_by_prefilter(rows, pseudonymized, "text_key")
    replaced = F.coalesce("replaced", F.array().cast(SPANS_SCHEMA))
    return unpack_row(
        union_by_name([candidates.join(pseudonymized, "text_key", "left"), unaffected]),
        text=F.coalesce("new_text", "row.text"),
        n_replaced=F.size(replaced),
        replaced=replaced,
    )


def _pseudonymize_texts(texts: DataFrame, style: _PiiExpressions) -> DataFrame:
    """Return ``new_text`` and the ``replaced`` spans for each distinct text that contains PII."""
    affected = materialize(_find_texts_with_pii(texts, style), "affected-texts")
    pattern = style.pattern(F.col("names"))
    matches = materialize(
        prefilter_by_keys(texts, affected, "text_key")
        .dropDuplicates(["text_key"])
        .join(affected, "text_key")
        .select(
            "text_key",
            F.regexp_extract_all("text", pattern, 0).alias("mentions"),
            F.split("text", pattern).alias("gaps"),
        ),
        "mentions",
    )
    segments = F.arrays_zip("mentions", F.transform("gaps", lambda gap: F.length(gap)))
    mentions = (
        matches.select("text_key", F.posexplode(segments).alias("place", "piece"))
        .select("text_key", "place", "piece.*")
        .toDF("text_key", "place", "mention", "gap")
        .where("mention IS NOT NULL")
        .withColumn("kind", evaluate_once(style.kind(F.col("mention"))))
        .withColumn("entity", evaluate_once(style.entity(F.col("mention"))))
    )
    surrogates = _assign_surrogates(mentions.select(*ENTITY_COLUMNS).distinct(), style)
    text_window = Window.partitionBy("text_key").orderBy("place")
    end = F.sum(F.col("gap") + F.length("mention")).over(text_window)
    span = F.struct(F.col("end") - F.length("mention"), "end", "kind").alias("span")
    rendered = style.rendered(F.col("mention"), F.col("surrogate")).alias("text")
    replacements = (
        mentions.join(surrogates, ENTITY_COLUMNS)
        .withColumn("end", end)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.struct(span, rendered))).alias("new"))
    )
    return matches.join(replacements, "text_key").select(
        "text_key",
        _interleave(F.col("gaps"), F.col("new.text")).alias("new_text"),
        F.col("new.span").cast(SPANS_SCHEMA).alias("replaced"),
    )


def _find_texts_with_pii(texts: DataFrame, style: _PiiExpressions) -> DataFrame:
    """Find texts with an identifier or a personal name, and collect their name words in ``names``.

    Each sequence of capitalized words produces lookup keys (``clue``), such as ``given kevin``. The
    name starts at any word whose key is listed, or is confirmed by a title or an email address
    anywhere in the corpus.
    """
    extracted = F.array_distinct(
        F.regexp_extract_all("text", F.lit(style.first_look), 0)
    )
    matches = materialize(
        texts.select("text_key", F.explode(extracted).alias("seen")), "first-look"
    )
    text = F.col("seen")
    is_identifier = F.col("seen").rlike(rf"[\d@]|{HAN}")
    words = F.regexp_extract_all("seen", F.lit(style.whole_words(style.name_word)), 0)
    candidates = matches.where(~is_identifier).withColumn("words", evaluate_once(words))
    candidates = candidates.select("*", F.posexplode("words").alias("place", "word"))

    def build_lookup_key(*parts: Column | str) -> Column:
        return F.lower(F.concat_ws(" ", *map(F.lit, parts)))

    word = F.col("word")
    next_word = F.get("words", F.col("place") + 1)
    has_title = text.rlike(rf"^{style.title}\.? ")
    is_inverted = text.contains(",")
    role = F.when(next_word.isNull() | is_inverted, "family").otherwise("given")
    local_part = F.regexp_extract("seen", r"^(\p{L}{2,}[._]\p{L}{2,})\d*@", 1)
    known_keys = union_by_name(
        df.select(lookup_key.alias("clue"))
        for df, lookup_key in [
            (candidates.where(has_title), build_lookup_key(role, word)),
            (
                matches.where(local_part != ""),
                build_lookup_key("pair", F.translate(local_part, "._", "  ")),
            ),
            (
                texts.sparkSession.range(1),
                F.explode(F.split(F.lit(",".join(style.listed)), ",")),
            ),
        ]
    )
    candidate_keys = candidates.where(has_title | next_word.isNotNull()).withColumn(
        "clue",
        F.explode(
            F.array(
                build_lookup_key(role, word), build_lookup_key("pair", word, next_word)
            )
        ),
    )
    name_words = candidate_keys.join(
        add_stage_boundary(known_keys.distinct()), "clue", "left_semi"
    ).select(
        "text_key",
        F.explode(F.slice("words", F.col("place") + 1, F.size("words"))).alias("word"),
    )
    case_variants = name_words.withColumn(
        "word", F.explode(F.array(word, F.upper(word), F.initcap(word)))
    )
    detections = union_by_name(
        [case_variants, matches.where(is_identifier).select("text_key")]
    )
    return detections.groupBy("text_key").agg(F.collect_set("word").alias("names"))


def _assign_surrogates(entities: DataFrame, style: _PiiExpressions) -> DataFrame:
    """Assign each entity a unique ``surrogate`` that does not collide with any real entity."""
    pending = entities = materialize(entities, "entities")
    # Standalone Han family names are only permuted, so they remain available as surrogates.
    reserved = entities.where(
        ~F.col("entity").rlike(f"^(?:{HAN_FAMILY_NAME_PATTERN})$")
    )
    assigned: list[DataFrame] = []
    for attempt in range(MAX_SURROGATE_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", evaluate_once(style.keyed(*ENTITY_COLUMNS, F.lit(str(attempt))))
        )
        candidates = seeded.select(
            *ENTITY_COLUMNS, evaluate_once(style.surrogate(attempt)).alias("surrogate")
        )
        unavailable = union_by_name(
            [reserved.toDF("kind", "surrogate"), *assigned]
        ).select("kind", "surrogate")
        accepted = (
            candidates.join(unavailable, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned.append(materialize(accepted, "surrogates"))
        if assigned[-1].count() == pending.count():
            return add_stage_boundary(union_by_name(assigned))
        pending = materialize(
            pending.join(assigned[-1], ENTITY_COLUMNS, "left_anti"), "entities"
        )
    raise ValueError(
        f"{pending.count()} entities found no free surrogate in {MAX_SURROGATE_ATTEMPTS} draws"
    )


class _PiiExpressions:
    """Expressions that detect and normalize PII, and generate and format surrogates for one key."""

    def __init__(self, key: str, scripts: Sequence[Script]) -> None:
        self.scripts = scripts
        self.key = hashlib.sha256(key.encode()).digest()
        pools = [
            names.split() for s in scripts for names in (s.female_names, s.male_names)
        ]
        given_names = [name for pool in pools for name in pool]
        family_names = [
            name for script in scripts for name in script.family_names.split()
        ]
        names_by_role = {"given": given_names, "family": family_names}
        self.listed = [
            f"{role} {name.lower()}"
            for role in names_by_role
            for name in names_by_role[role]
        ]
        pools += [script.initials for script in scripts]
        pools += [names.family_names.split() for names in HAN_NAMES]
        cycles = [sorted(pool, key=self._keyed_order) for pool in pools]
        self.swaps = {old: new for c in cycles for old, new in zip(c, c[1:] + c[:1])}

        self.letters = "".join(script.letters for script in scripts)
        local_char = f"[{self.letters}0-9._%+-]"
        label_char = f"[{self.letters}0-9-]"
        email = rf"(?:{local_char}{{1,64}}+|{HAN}{{1,4}}\d*+)@{label_char}++(?:\.{label_char}++){{1,16}}"
        number = rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})(?!\.\d)"
        han_name = f"(?={HAN})(?:{'|'.join(map(_han_pattern, HAN_NAMES))})"
        self.identifiers = "|".join([email, *CODE_PATTERNS.values(), number, han_name])

        self.title = _regex_alternation(
            title for script in scripts for title in script.titles.split()
        )
        capitalized = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}(?:\p{Ll}++|\p{Lu}++)"
        self.name_word = word = rf"(?!{self.title}[. ]){capitalized}(?:-{capitalized})?"
        next_word = rf" (?:\p{{Lu}}\. ?|{_regex_alternation(PARTICLES.split())} ){{0,3}}{word}(?!{local_char}*+@)"
        inverted_name = (
            rf"{word}, {_regex_alternation(given_names)}(?! \p{{Lu}}\p{{L}})"
        )
        full_name = rf"(?:{self.title}\.?|{word})(?:{next_word}){{1,15}}"
        # This lookahead rejects nearly all words before the long alternations are tried.
        before_capital = (
            rf"(?=[{self.letters}'’-]{{2,40}}+[.,]? (?:[a-z]{{2,3}} ){{0,2}}\p{{Lu}})"
        )
        names = f"{before_capital}(?:{full_name}|{inverted_name})"
        self.first_look = self.whole_words(f"{self.identifiers}|{names}")

    def whole_words(self, pattern: str) -> str:
        """Wrap a pattern in word boundaries so that it cannot match inside a word."""
        return f"(?<![{self.letters}0-9])(?:{pattern})(?![{self.letters}0-9])"

    def _keyed_order(self, name: str) -> bytes:
        return hmac.digest(self.key, name.encode(), "sha256")

    def keyed(self, *parts: Column | str) -> Column:
        """Compute the HMAC-SHA256 of the given string columns."""
        padded_key = self.key.ljust(64, b"\0")
        inner_key, outer_key = (
            F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
        )
        message = F.concat_ws("\0", *parts).cast("binary")
        return F.sha2(
            F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
        )

    def pattern(self, names: Column) -> Column:
        """Build a regex that matches any identifier, any of ``names``, and their leading initials."""
        # Sort descending so that a double-barreled name is tried before its first half.
        alternation = F.concat_ws("|", F.lit("(?!)"), F.sort_array(names, asc=False))
        initial = r"\p{Lu}(?=\. ?(?:\p{Lu}\. ?){0,3}(?:NAMES))"
        template = self.whole_words(f"{self.identifiers}|NAMES|{initial}")
        return F.replace(F.lit(template), F.lit("NAMES"), alternation)

    def kind(self, mention: Column) -> Column:
        """Classify a mention by entity type."""
        cases = F.when(mention.contains("@"), "email").when(
            mention.rlike(HAN), "han_person"
        )
        for kind, pattern in (NUMBER_PATTERNS | CODE_PATTERNS).items():
            cases = cases.when(mention.rlike(f"^(?:{pattern})$"), kind)
        return cases.otherwise("person")

    def entity(self, mention: Column) -> Column:
        """Normalize a mention by removing its formatting. Family names use the masculine form."""
        digits = F.regexp_replace(mention, r"\D", "")
        zeros = F.repeat(F.lit("0:"), 9 - F.size(F.split(mention, ":")))
        hextets = F.replace(F.lower(mention), F.lit("::"), F.concat(F.lit(":"), zeros))
        family_name = F.initcap(mention)
        for male_ending, female_ending in self._gendered_endings():
            family_name = F.regexp_replace(
                family_name, f"{female_ending}$", male_ending
            )
        return _select_by_kind(
            email=F.lower(mention),
            ipv4=F.regexp_replace(mention, r"\b0+(?=\d)", ""),
            card=digits,
            ssn=digits,
            phone=F.right(F.substr(digits, F.lit(2)), F.lit(SUBSCRIBER_DIGITS)),
            ipv6=F.regexp_replace(hextets, r"\b0+(?=\w)", ""),
            iban=F.translate(mention, " ", ""),
            person=family_name,
            han_person=F.translate(mention, " ", ""),
        )

    def surrogate(self, attempt: int) -> Column:
        """Generate a surrogate for ``entity`` from ``seed``. Later attempts produce longer words."""
        entity = F.col("entity")
        seed = F.col("seed")
        extra_length = attempt // 2
        domain = F.substring_index(entity, "@", -1)
        tld = F.substring_index(entity, ".", -1)
        local_part = F.concat(
            F.substring_index(entity, "@", 1), F.lit("0" * extra_length)
        )
        # Seed by domain so that addresses on the same domain share a surrogate domain.
        labels = self._scrambled(
            F.regexp_replace(domain, r"[^.]+$", ""), self.keyed(domain)
        )
        octets = [
            _random_int(seed, F.lit(n), 223 if n == 0 else 254) + 1 for n in range(4)
        ]
        card_body = F.concat(
            F.left(entity, F.lit(1)), _random_digits(seed, F.length(entity) - 2)
        )
        hextets = [_random_int(seed, F.lit(n), 2**16) for n in range(6)]
        country = F.left(entity, F.lit(2))
        account = F.substr(entity, F.lit(5))
        account = F.upper(self._scrambled(F.lower(account), seed))
        return _select_by_kind(
            email=F.concat(self._scrambled(local_part, seed), F.lit("@"), labels, tld),
            ipv4=F.format_string("%d.%d.%d.%d", *octets),
            card=F.concat(card_body, _luhn_check_digit(card_body)),
            # SSNs that begin with 9 are never issued.
            ssn=F.concat(F.lit("9"), _random_digits(seed, F.lit(8))),
            phone=_random_digits(seed, F.length(entity)),
            # This prefix is reserved for documentation.
            ipv6=F.format_string("2001:db8" + ":%x" * 6, *hextets),
            iban=F.concat(
                country, _iban_check_digits(F.concat(account, country)), account
            ),
            person=self._by_script(
                entity,
                lambda script: _random_family_name(script, seed, 2 + extra_length),
            ),
            han_person=F.coalesce(
                *[self._han_name(names, extra_length) for names in HAN_NAMES]
            ),
        )

    def rendered(self, mention: Column, surrogate: Column) -> Column:
        """Format the surrogate to match the mention's layout, case and gender."""
        digits = F.regexp_replace(mention, r"\D", "")
        new_digits = F.concat(
            F.left(digits, F.length(digits) - F.length(surrogate)), surrogate
        )
        number = _interleave(F.split(mention, r"\d"), F.split(new_digits, ""))
        spaced_name = F.regexp_replace(
            surrogate, f"^(?:{HAN_FAMILY_NAME_PATTERN})", "$0 "
        )
        cased_chars = F.zip_with(
            F.split(mention, ""),
            F.split(surrogate, ""),
            lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
        )
        return _select_by_kind(
            email=F.array_join(cased_chars, ""),
            ipv4=surrogate,
            card=number,
            ssn=number,
            phone=number,
            ipv6=surrogate,
            iban=_interleave(F.split(mention, r"\w"), F.split(surrogate, "")),
            person=self._rendered_name(mention, surrogate),
            han_person=F.when(mention.contains(" "), spaced_name).otherwise(surrogate),
        )

    def _rendered_name(self, mention: Column, surrogate: Column) -> Column:
        word = F.initcap(mention)

        def inflect(script: Script) -> Column:
            male_ending, female_ending = script.family_endings[0]
            is_female = word.rlike(
                _regex_alternation([ending for _, ending in script.family_endings])
                + "$"
            )
            female_form = F.regexp_replace(surrogate, f"{male_ending}$", female_ending)
            return F.when(is_female, female_form).otherwise(surrogate)

        replacement = F.coalesce(
            self._swapped(word), self._by_script(surrogate, inflect)
        )
        return F.when(mention == F.upper(mention), F.upper(replacement)).otherwise(
            replacement
        )

    def _swapped(self, name: Column) -> Column:
        """Map a listed name or initial through the keyed permutation; return null otherwise."""
        pairs = ",".join(f"{old}:{new}" for old, new in self.swaps.items())
        return F.try_element_at(F.str_to_map(F.lit(pairs)), name)

    def _han_name(self, names: HanNames, extra_length: int) -> Column:
        """Generate a new family name and a same-gender given name; null for other languages."""
        entity, seed = F.col("entity"), F.col("seed")
        family_name = F.regexp_extract(
            entity, f"^{_regex_alternation(names.family_names.split())}", 0
        )
        given_length = F.length(entity) - F.length(family_name)

        def sample_char(index: Column) -> Column:
            female_char, male_char = (
                _random_choice(seed, index, pool)
                for pool in (names.female_characters, names.male_characters)
            )
            return F.when(
                entity.rlike(f"[{names.female_characters}]$"), female_char
            ).otherwise(male_char)

        given_name = F.array_join(
            F.transform(F.sequence(F.lit(1), given_length + extra_length), sample_char),
            "",
        )
        return F.concat(
            self._swapped(family_name),
            F.when(given_length > 0, given_name).otherwise(""),
        )

    def _gendered_endings(self) -> list[tuple[str, str]]:
        return [
            pair
            for script in self.scripts
            for pair in script.family_endings
            if any(pair)
        ]

    def _by_script(self, text: Column, value_fn: Callable[[Script], Column]) -> Column:
        """Select a value by the script of the text's first letter, defaulting to the first script."""
        default, *others = self.scripts
        cases = [
            F.when(text.rlike(f"^[{script.letters}]"), value_fn(script))
            for script in others
        ]
        return F.coalesce(*cases, value_fn(default))

    def _scrambled(self, text: Column, seed: Column) -> Column:
        """Randomize each digit, vowel and consonant, preserving its character class and script."""
        han_characters = "".join(
            n.female_characters + n.male_characters for n in HAN_NAMES
        )

        def replace_char(char: Column, index: Column) -> Column:
            cases = F.when(char.rlike(r"\d"), _random_choice(seed, index, "0123456789"))
            cases = cases.when(
                char.rlike(HAN), _random_choice(seed, index, han_characters)
            )
            for script in self.scripts:
                for char_class, pool in (
                    (script.vowels,) * 2,
                    (script.letters, script.consonants),
                ):
                    cases = cases.when(
                        char.rlike(f"[{char_class}]"), _random_choice(seed, index, pool)
                    )
            return cases.otherwise(char)

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _select_by_kind(**values: Column) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind, value) for kind, value in values.items()]
    )


def _random_int(seed: Column, index: Column, upper_bound: int) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(upper_bound))


def _random_choice(seed: Column, index: Column, characters: str) -> Column:
    return F.substr(
        F.lit(characters), _random_int(seed, index, len(characters)) + 1, F.lit(1)
    )


def _random_digits(seed: Column, count: Column) -> Column:
    digits = F.transform(
        F.sequence(F.lit(1), count), lambda n: _random_int(seed, n, 10).cast("string")
    )
    return F.array_join(digits, "")


def _random_family_name(script: Script, seed: Column, num_syllables: int) -> Column:
    pools = [script.consonants, script.vowels] * num_syllables + [script.consonants]
    first, *rest = (
        _random_choice(seed, F.lit(n), pool) for n, pool in enumerate(pools)
    )
    return F.concat(F.upper(first), *rest, F.lit(script.family_endings[0][0]))


def _luhn_check_digit(body: Column) -> Column:
    """Compute the Luhn check digit for a card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(body), ""), weight_digit)
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.pmod(-total, F.lit(10)).cast("string")


def _iban_check_digits(account_and_country: Column) -> Column:
    """Compute the two mod-97 check digits for an IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(account_and_country, ""), F.lit(0), update_remainder
    )
    return F.format_string("%02d", 98 - remainder * 100 % 97)


def _han_pattern(names: HanNames) -> str:
    """Build a regex that matches one language's Han names.

    Single-character family names are also ordinary words, so they only match when followed by an
    honorific or a common given-name character.
    """
    family_names = names.family_names.split()
    honorific = _regex_alternation(names.honorifics.split())
    given_char = f"[{names.female_characters}{names.male_characters}]"
    if min(map(len, family_names)) > 1:
        return f"{_regex_alternation(family_names)}(?: (?={given_char}))?(?:(?!{honorific}){HAN}){{0,3}}"
    return f"{_regex_alternation(family_names)}(?:{HAN}{{0,2}}?(?={honorific})|{given_char}{{1,2}})"


def _interleave(gaps: Column, values: Column) -> Column:
    """Concatenate alternating elements of ``gaps`` and ``values``, starting with the first gap."""
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
