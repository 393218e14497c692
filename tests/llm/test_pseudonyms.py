"""All numbers, addresses and tokens in this file are synthetic test data."""

import hashlib
import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from ridelake.llm.feistel import permute
from ridelake.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.made_up import (
    sorted_rows,
    documents,
    get_physical_plan,
    with_clashing_columns,
)

PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "3782 822463 10005",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "ip_address": ["192.0.2.17", "10.255.0.99"],
    "ssn": ["219-09-9999", "667-01-0001", "001-99-0001"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "29 February 2024",
        "February 29, 2024",
        "1900-01-01",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "email": [
        "jo.doe7@mail.example.com",
        "JO.DOE7@MAIL.EXAMPLE.COM",
        "éloïse+иван@example.org",
    ],
    "secret": [hashlib.sha1(b"made up").hexdigest()],
}
NON_PII_TEXT = "On 2023-02-29 or 31.04.2020, v1.2.3.4.5 at 300.1.1.1 cost 1,250.75; DE00370400440532013000 666-12-3456 @ 9"
NON_PII_TEXT += " ISBN 9780000000019"
ALL_PII_VALUES = [value for values in PII_VALUES.values() for value in values]
ROWS = [
    *enumerate(ALL_PII_VALUES),
    (100, "Für 😀 " + ", and ".join(ALL_PII_VALUES) + "."),
    (101, NON_PII_TEXT),
    (102, None),
    (103, ""),
    (
        104,
        "+1 (202) 555-0143 192.0.2.17 4111111111111111 4111111111111111!! 2024-02-29T10:00",
    ),
    (105, "a1" * 300_000 + " 192.0.2.17" * 500),
    *[(None, "192.0.2.17")] * 2,
]


@pytest.fixture(scope="module")
def hidden(spark):
    return pseudonymise(
        with_clashing_columns(documents(spark, ROWS)), "test secret"
    ).checkpoint()


@pytest.fixture(scope="module")
def results(hidden):
    return {row.doc_id: row for row in hidden.collect()}


@pytest.fixture(scope="module")
def pseudonyms(results):
    return {
        kind: [results[ALL_PII_VALUES.index(value)].text for value in values]
        for kind, values in PII_VALUES.items()
    }


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits(number)))
        )
        % 10
        == 0
    )


def test_feistel_network_is_an_invertible_permutation(spark):
    radices, key = lit([7, 10, 1, 9]), lit("key")
    domain = spark.range(630).selectExpr(
        "CAST(array(id DIV 90, id DIV 9 % 10, 0, id % 9) AS ARRAY<INT>) AS plain"
    )
    permuted = domain.withColumn("mixed", permute(col("plain"), radices, key))
    rows = permuted.withColumn(
        "back", permute(col("mixed"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.mixed for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.mixed == row.plain for row in rows) < 8


def test_detects_and_replaces_every_pii_type(results):
    kinds = [kind for kind, values in PII_VALUES.items() for _ in values]
    for doc_id, (value, kind) in enumerate(zip(ALL_PII_VALUES, kinds)):
        assert results[doc_id].findings == [(kind, results[doc_id].text)]
        assert results[doc_id].text != value


def test_pseudonyms_preserve_format_and_validity(pseudonyms):
    for kind in PII_VALUES.keys() - {"date"}:
        for value, pseudonym in zip(PII_VALUES[kind], pseudonyms[kind]):
            format_masks = (
                [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]
                for text in (value, pseudonym)
            )
            assert next(format_masks) == next(format_masks)
    assert [passes_luhn(number) for number in pseudonyms["card"]] == [
        True,
        True,
        False,
        True,
    ]
    assert all(ipaddress.IPv4Address(address) for address in pseudonyms["ip_address"])
    assert all(
        re.fullmatch(r"(?!000|666|9)...-(?!00)..-(?!0000)....", number)
        for number in pseudonyms["ssn"]
    )
    for iban in (iban.replace(" ", "") for iban in pseudonyms["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert pseudonyms["email"][0].endswith(".com") and int(pseudonyms["secret"][0], 16)


def test_pseudonyms_are_consistent_across_formats_and_documents(pseudonyms, results):
    assert digits(pseudonyms["card"][1]) == pseudonyms["card"][0]
    assert len({digits(number)[-10:] for number in pseudonyms["phone"][:3]}) == 1
    assert pseudonyms["iban"][1].replace(" ", "") == pseudonyms["iban"][0]
    assert pseudonyms["email"][1].lower() == pseudonyms["email"][0]
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    (parsed_date,) = {
        datetime.strptime(text, fmt).date()
        for text, fmt in zip(pseudonyms["date"], date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)

    assert (
        results[100].text
        == "Für 😀 "
        + ", and ".join(p for values in pseudonyms.values() for p in values)
        + "."
    )
    first_by_kind = {kind: values[0] for kind, values in pseudonyms.items()}
    assert results[
        104
    ].text == "{phone} {ip_address} {card} {card}!! {date}T10:00".format(
        **first_by_kind
    )
    assert results[105].text == "a1" * 300_000 + f" {first_by_kind['ip_address']}" * 500


def test_non_pii_null_and_empty_texts_are_unchanged(results):
    assert [(results[n].text, results[n].findings) for n in (101, 102, 103)] == [
        (NON_PII_TEXT, []),
        (None, []),
        ("", []),
    ]


def test_depseudonymise_restores_texts_only_with_same_secret(hidden):
    assert sorted_rows(
        depseudonymise(hidden, "test secret").select("doc_id", "text")
    ) == sorted_rows(ROWS)
    assert (
        depseudonymise(hidden.filter("doc_id = 0"), "another secret").first().text
        != ALL_PII_VALUES[0]
    )


def test_physical_plan_has_no_python_udf_shuffle_or_secret(spark, sample_dir):
    plan = get_physical_plan(
        pseudonymise(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "test secret"
        )
    )
    assert not re.search("Python|Arrow|Exchange|test secret", plan)
