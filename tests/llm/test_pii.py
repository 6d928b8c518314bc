"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginbook.llm.person_names import SCRIPTS
from marginbook.llm.pii import replace_pii
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import collect, random_text, table, words

LATIN, CYRILLIC, _ = SCRIPTS
PII_FREE_TEXT = "Version 2.0.1 of 2024-09-20 costs 1,234.50 in New York; see 999.1.1.1 or 1.2.3.4.5, Mary."
TEXTS = {
    "phones": "Call +1 (212) 555-0100 or 212-555-0100, not 212-555-0101.",
    "emails": "語 Jo.Doe42@mail.example.com, jo.doe42@mail.example.com; иван@mail.example.com.",
    "numbers": "4111 1111 1111 1111 is 4111111111111111 192.0.2.17 078-05-1120",
    "latin": "Mary Smith met John Smith. Ms. Smith and Dr. O'Brien agree, said Mary to Smith",
    "cyrillic": "Анна Иванова и Сергей Иванов",
    "again": "212.555.0100",
    "clean": PII_FREE_TEXT,
    "titled": "Dear Mr. Kevin Miller, Dr. Oluwaseun van der Berg; tarquin.oakes@example.org",
    "learnt": "Yesterday Oluwaseun Adeyemi saw Tarquin Oakes and Maria Garcia Lopez",
    "spellings": "John F. Kennedy, JOHN SMITH and Smith, John",
    "han": "田中太郎と田中さん。王伟说 王伟@example.com",
    "spaced": "+44 20 7946 0958 or 020 7946 0958 or 212 555 0100",
    "codes": "2001:0DB8::1 is 2001:db8:0:0:0:0:0:1,"
    " DE89 3704 0044 0532 0130 00 is DE89370400440532013000",
}


@pytest.fixture(scope="module")
def replaced(spark):
    result = replace_pii(table(spark, list(enumerate(TEXTS.values()))), "first key")
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    return dict(zip(TEXTS, sorted(collect(result))))


def test_phone_surrogates_preserve_format_and_are_consistent(replaced):
    pattern = (
        r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or \1-\2-\3, not (\d{3}-\d{3}-\d{4})\."
    )
    *phone_parts, other_phone = re.fullmatch(pattern, replaced["phones"].text).groups()
    assert (
        len({"-".join(phone_parts), other_phone, "212-555-0100", "212-555-0101"}) == 4
    )
    assert replaced["again"].text == ".".join(phone_parts)


def test_email_surrogates_preserve_format_case_script_and_shared_domain(replaced):
    pattern = r"語 ([A-Z][a-z]\.[A-Z][a-z]{2}\d\d)(@[a-z]{4}\.[a-z]{7}\.com), (\S+)\2; [а-я]{4}\2\."
    first, _, second = re.fullmatch(pattern, replaced["emails"].text).groups()
    assert first.lower() == second and not re.search(
        "doe42|example|иван", replaced["emails"].text
    )


def test_number_surrogates_are_valid_and_offsets_refer_to_original_text(replaced):
    row = replaced["numbers"]
    pattern = r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) is \1\2\3\4 (?:\d{1,3}\.){3}\d{1,3} 9..-..-\d{4}"
    card = "".join(re.fullmatch(pattern, row.text).groups())
    assert (
        sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(card)) % 10 == 0
    )
    originals = [TEXTS["numbers"][span.start : span.end] for span in row.replaced]
    assert originals == ["4111 1111 1111 1111", *TEXTS["numbers"].split()[-3:]]
    assert [span.kind for span in row.replaced] == ["card", "card", "ipv4", "ssn"]
    assert not any(original in row.text for original in originals)


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Ms\. \2 and Dr\. (\w+) agree, said \1 to \2"
    female_name, surname, male_name, doctor_name = re.fullmatch(
        pattern, replaced["latin"].text
    ).groups()
    assert (
        female_name in LATIN.female_names.split()
        and male_name in LATIN.male_names.split()
    )
    assert (
        len({female_name, surname, male_name, doctor_name, "Mary", "John", "Smith"})
        == 7
    )
    female_name, _, male_name = re.fullmatch(
        r"(\w+) ([А-я]+ов)а и (\w+) \2", replaced["cyrillic"].text
    ).groups()
    assert (
        female_name in CYRILLIC.female_names.split()
        and male_name in CYRILLIC.male_names.split()
    )
    assert not re.search("Анна|Иванов|Сергей", replaced["cyrillic"].text)


def test_replaces_full_names_in_all_formats(replaced):
    patterns = {
        "titled": r"Dear Mr\. \w+ \w+, Dr\. (\w+) van der \w+; \S+",
        "learnt": r"Yesterday (\w+) \w+ saw \w+ \w+ and \w+ \w+ \w+",
        "spellings": r"(\w+) [A-EG-Z]\. \w+, (\w+) (\w+) and (\w+), \1",
        "han": r"(\w{2,3})\w\wと\1さん。\w\w说 [一-鿿]{2}@\w+\.com",
    }
    groups = {
        name: re.fullmatch(patterns[name], replaced[name].text).groups()
        for name in patterns
    }
    assert groups["titled"] == groups["learnt"]
    given_name, upper_given_name, upper_surname, surname = groups["spellings"]
    assert (upper_given_name, upper_surname) == (given_name.upper(), surname.upper())
    originals = "miller oluwaseun berg tarquin oakes adeyemi garcia lopez kennedy smith"
    texts = " ".join(replaced[name].text.lower() for name in patterns)
    # A given name from the name list can be the surrogate for another name, but never for itself.
    assert not [part for part in [*originals.split(), "田中", "王伟"] if part in texts]
    assert given_name != "John" and "Kevin" not in replaced["titled"].text
    assert "Maria" not in replaced["learnt"].text


def test_number_surrogates_are_consistent_across_formats(replaced):
    pattern = r"\+44 2(\d \d{4} \d{4}) or 02\1 or (\d{3} \d{3} \d{4})"
    uk_phone, us_phone = re.fullmatch(pattern, replaced["spaced"].text).groups()
    assert uk_phone != "0 7946 0958" and us_phone == replaced["again"].text.replace(
        ".", " "
    )
    pattern = r"(\S+) is \1, (.+) is (DE\d{20})"
    address, spaced_iban, iban = re.fullmatch(pattern, replaced["codes"].text).groups()
    assert ipaddress.ip_address(address) != ipaddress.ip_address("2001:db8::1")
    assert spaced_iban.replace(" ", "") == iban not in TEXTS["codes"]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_replaces_pii_injected_into_random_texts(spark):
    rng = random.Random(3)
    texts = []
    mentions_by_doc = []
    surnames = [f"Q{word}" for word in words(rng, 40)]
    for _ in range(60):
        text, mentions = "", []
        for _ in range(rng.randint(0, 6)):
            surname, number = rng.choice(surnames), rng.randint(10, 60)
            prefix, mention, entity = rng.choice(
                [
                    ("Dr. ", rng.choice([surname, surname.upper()]), surname),
                    (
                        "",
                        rng.choice(["212-555-01", "(212) 555 01"]) + str(number),
                        number,
                    ),
                    (
                        "",
                        rng.choice([str.lower, str])(f"{surname}@example.com"),
                        f"{surname}@",
                    ),
                ]
            )
            text += f"{random_text(rng, 3, 'abcé語')} {prefix}"
            mentions.append((len(text), len(text) + len(mention), entity))
            text += f"{mention} and "
        texts.append(text)
        mentions_by_doc.append(mentions)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    pairs = set()
    for row in collect(replace_pii(table(spark, list(enumerate(texts))), "first key")):
        mentions = mentions_by_doc[row.doc_id]
        assert [span[:2] for span in row.replaced] == [
            mention[:2] for mention in mentions
        ]
        offsets = [0, *[offset for mention in mentions for offset in mention[:2]], None]
        gaps = [
            re.escape(texts[row.doc_id][a:b])
            for a, b in zip(offsets[::2], offsets[1::2])
        ]
        surrogates = re.fullmatch("(.+?)".join(gaps), row.text).groups()
        pairs |= {
            (m[2], re.sub(r"\W", "", surrogate.lower()))
            for m, surrogate in zip(mentions, surrogates)
        }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) > 60
    [new_path] = set(checkpoint_dir.glob("*")) - existing_paths
    assert not [
        surname
        for surname in surnames
        if surname in str(pq.read_table(new_path).to_pylist())
    ]


def test_text_without_pii_is_unchanged(replaced):
    assert (replaced["clean"].text, replaced["clean"].n_replaced) == (PII_FREE_TEXT, 0)


def test_surrogates_avoid_collisions_and_real_values_in_small_value_space(spark):
    addresses = [f"{letter}@example.com" for letter in string.ascii_lowercase]
    result = replace_pii(table(spark, [(1, " ".join(addresses))]), "first key").first()
    assert len(set(result.text.split()) - set(addresses)) == 26


def test_handles_edge_case_rows_with_different_key(spark, replaced):
    phone = TEXTS["again"]
    rows = [
        (1, None),
        (2, ""),
        (None, phone),
        (3, phone),
        (3, phone),
        (4, "a" * 500_000),
    ]
    result = replace_pii(
        table(spark, [*rows, (5, f"{phone} and " * 5000)]), "second key"
    ).collect()
    surrogate = next(row.text for row in result if row.doc_id is None)
    assert surrogate not in (phone, replaced["again"].text)
    expected = [
        *rows[:2],
        (None, surrogate),
        (3, surrogate),
        (3, surrogate),
        rows[-1],
        (5, f"{surrogate} and " * 5000),
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in result], expected)


def test_empty_input_returns_no_rows(spark):
    assert replace_pii(table(spark, []), "first key").collect() == []
