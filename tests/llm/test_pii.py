"""Test that surrogates preserve entity type and format and are applied consistently. All PII and keys are synthetic."""

import ipaddress
import re
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mergemart.llm.person_names import GIVEN_NAMES
from mergemart.llm.pii import assign_surrogates, replace_pii
from mergemart.llm.pii_entities import (
    ATTEMPTS_PER_LENGTH,
    PiiDetector,
    make_surrogate,
    match_format,
)
from mergemart.llm.queries import pseudonymised_documents
from tests.helpers import create_dataframe, values
from tests.llm.corpus import LONG_TEXT, documents

SECRET = b"made up for the tests"
DETECTOR = PiiDetector()
EDGE_CASE_FRAGMENTS = [
    *"01@.:-+ İßa(",
    "Dr. ",
    "Anna ",
    "Ǆx",
    "token=",
    "4111",
    "漢",
    "7 İx",
    " Road",
    "Ulmweg 1",
]
EXAMPLES = [
    ("email", "write to ", "Ada.Quill+x7@mail.example.org", "."),
    ("email", "", "иван@почта.example", ""),
    ("phone", "call +1 ", "(202) 555-0143", " now"),
    ("phone", "call +49 ", "30 1234 5678", "."),
    ("card", "card ", "4111 1111 1111 1111", ","),
    ("card", "card ", "378282246310005", ""),
    ("iban", "to ", "DE89 3704 0044 0532 0130 00", " please"),
    ("national_id", "no. ", "078-05-1120", ""),
    ("ipv4", "from ", "192.0.2.17", "."),
    ("ipv6", "from ", "2001:db8::8a2e:370:7334", " on"),
    ("address", "at ", "221B Old Quill Street", ", upstairs"),
    ("address", "au ", "14, rue de la Plume", "."),
    ("address", "en la ", "Calle del Tintero, 8", " hoy"),
    ("address", "in der ", "Federstraße 12a", "."),
    ("birth_date", "Date of birth: ", "1988-02-29", "."),
    ("birth_date", "geboren am ", "03.07.1961", " in"),
    ("secret", 'api_key = "', "Zx81QmT0pLk4", '"'),
]


def shape(text):
    return re.sub(r"[^\W_]", "x", text)


def replaced(text):
    assert DETECTOR.mentions_in_batch(pa.array([None, text])) == [
        [],
        DETECTOR.mentions(text),
    ]
    for start, end, kind, value in reversed(DETECTOR.mentions(text)):
        text = (
            text[:start]
            + match_format(
                text[start:end], kind, make_surrogate(SECRET, kind, value, 0)
            )
            + text[end:]
        )
    return text


@pytest.mark.parametrize(("kind", "before", "entity", "after"), EXAMPLES)
def test_surrogate_preserves_entity_type_and_format(kind, before, entity, after):
    text = before + entity + after
    for version in (text, replaced(text)):
        assert [mention[:3] for mention in DETECTOR.mentions(version)] == [
            (len(before), len(before + entity), kind)
        ]
    assert entity not in replaced(text) and shape(replaced(text)) == shape(text)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-05-06 at 12:30:45, 3.1415926535897932 and 1.2.3.4.5 and 999.1.1.1",
        "The secret: patience. Order 1234567890123 of std::vector",
        "Maria went home. The Dr. said so.",
        "Wall Street fell 3.5 Per Cent Down The Road. Der Umweg 2024. Stubborn 2001-02-03, born 2001-02-30",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert DETECTOR.mentions(text) == []


@pytest.mark.parametrize(
    ("script", "gender", "name", "pattern"),
    [
        ("latin", "female", "Maria Quillfeather", "[A-Z][a-z]{11}"),
        ("latin", "male", "Jürgen Öztürk", "[A-Z][a-z]{5}"),
        ("cyrillic", "female", "Ольга Смирнова", "[А-Я][а-я]+ова"),
        ("greek", "male", "Νίκος Παπαδόπουλος", "[Α-Ω][α-ω]+ος"),
    ],
)
def test_name_surrogate_preserves_gender_and_script_and_is_reused(
    script, gender, name, pattern
):
    given_name, family_name = name.split()
    text = f"{name} {given_name.upper()} , {family_name} , {given_name}"
    new_given_name, new_family_name, *later_mentions = (
        replaced(text).replace(",", "").split()
    )
    assert new_given_name in GIVEN_NAMES[script, gender].split() and re.fullmatch(
        pattern, new_family_name
    )
    assert new_given_name != given_name and new_family_name != family_name
    assert later_mentions == [new_given_name.upper(), new_family_name, new_given_name]


def test_address_surrogate_preserves_street_type_even_with_longer_house_number():
    assert re.fullmatch(
        r"[A-Z][a-z]{4}straße [1-9]\d[a-z]", replaced("Federstraße 12a")
    )
    longer_surrogate = make_surrogate(
        SECRET, "address", "7 rue de la plume", ATTEMPTS_PER_LENGTH
    )
    assert re.fullmatch(
        r"[1-9]\d rue de la [A-Z][a-z]{4}",
        match_format("7 rue de la Plume", "address", longer_surrogate),
    )


def test_birth_dates_are_permuted_within_year_consistently_across_formats():
    dates = [str(date(1988, 1, 1) + timedelta(offset)) for offset in range(366)]
    surrogates = [replaced(f"born {day}").removeprefix("born ") for day in dates]
    assert sorted(surrogates) == dates and all(
        old != new for old, new in zip(dates, surrogates)
    )
    year, month, day = surrogates[dates.index("1988-03-25")].split("-")
    actual = replaced("DOB 25.03.1988 DOB 03/25/1988 DOB 25/03/1988")
    assert (
        actual
        == f"DOB {day}.{month}.{year} DOB {month}/{day}/{year} DOB {day}/{month}/{year}"
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_text_is_unchanged_unless_pii_is_detected(text):
    assert replaced(text) == text or DETECTOR.mentions(text)


def test_surrogate_is_consistent_across_documents_and_formats_and_depends_on_secret(
    spark,
):
    docs = documents(
        spark,
        [
            "4111-1111-1111-1111 BO@EXAMPLE.ORG",
            f"{LONG_TEXT} 4111111111111111 bo@example.org",
        ],
    )
    (_, first_text, spans), (_, second_text, _) = values(
        replace_pii(docs, SECRET), "doc_id", "text", "pii_spans"
    )
    assert second_text == f"{LONG_TEXT} {first_text.replace('-', '').lower()}"
    assert [
        first_text[span["start"] : span["end"]] for span in spans
    ] == first_text.split()
    assert make_surrogate(b"another", "email", "bo@example.org", 0) not in second_text


def test_replaces_birth_dates_when_input_covers_entire_year(spark):
    text = " ".join(
        f"born {date(1990, 1, 1) + timedelta(offset)} at 9 Quill Lane"
        for offset in range(365)
    )
    assert values(replace_pii(documents(spark, [text]), SECRET), "text") == [
        (replaced(text),)
    ]


def test_surrogates_are_unique_and_disjoint_from_input_when_format_is_exhausted(spark):
    addresses = list(map(".".join, product("123456", *["123456789"] * 3)))
    entities = create_dataframe(
        spark, "kind string, value string", [("ipv4", address) for address in addresses]
    )
    surrogates = dict(values(assign_surrogates(entities, SECRET), "value", "surrogate"))
    assert len(set(surrogates.values()) - set(addresses)) == len(addresses)
    assert all(ipaddress.ip_address(address) for address in surrogates.values())


def test_replaces_only_pii_in_sample_documents(spark, data_dir, sample_docs):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}|\b\d{16}\b"
    )
    pseudonymised = values(
        pseudonymised_documents(spark, data_dir), "doc_id", "text", "n_replaced"
    )
    for (_, before), (_, after, n_replaced) in zip(
        values(sample_docs, "doc_id", "text"), pseudonymised, strict=True
    ):
        entities = pii_pattern.findall(before)
        assert n_replaced == len(entities) and not any(
            entity in after for entity in entities
        )
        assert all(part in after for part in pii_pattern.split(before)) and len(
            after
        ) == len(before)
