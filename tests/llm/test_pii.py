"""All numbers, addresses, keys and secrets in this module are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_texts,
    read_corpus_texts,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    get_physical_plan,
    records,
    collect_tuples,
)
from wattlake.llm import queries
from wattlake.llm.feistel import FeistelCipher
from wattlake.llm.pii import pseudonymise

PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["078-05-1120", "899-99-9999"],
    "phone": ["+1 (866) 555-0627", "866.555.0627", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "255.255.255.255"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "2199/12/31"],
    "email": [
        "jo.doe+news@mail.example.com",
        "Jo.Doe+news@Mail.Example.com",
        "zoë@example.org",
    ],
    "credential": [
        "AKIA" + "MADEUP00" * 2,
        "password=made-up-42",
        'token = "0123456789abcdef',
    ],
}
NON_PII_TEXT = (
    "4111111111111112 DE00370400440532013000 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 1799-12-31 13/13/2020 "
    "x4111111111111111 version 2.0, a secret: nobody knows; 555-0627 user@host"
)


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def shape(value: str) -> str:
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", value))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    texts = [
        (doc_id, f"See ({value} ), and\n{value}")
        for doc_id, (_, value) in enumerate(samples)
    ]
    pseudonym_by_value = {}
    for row in records(
        pseudonymise(documents(spark, texts), "one secret").select(
            "doc_id", "text", "findings"
        )
    ):
        kind, value = samples[row["doc_id"]]
        pseudonym = pseudonym_by_value[value] = row["findings"][0]["pseudonym"]
        assert (
            row["findings"] == [{"kind": kind, "pseudonym": pseudonym}] * 2
            and row["text"] == f"See ({pseudonym} ), and\n{pseudonym}"
        )
    return pseudonym_by_value


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and (
            shape(pseudonym) == shape(value) or value in PII_SAMPLES["ip"]
        )
    assert pseudonyms["password=made-up-42"].startswith("password=")


def test_pseudonyms_are_valid(pseudonyms):
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in PII_SAMPLES["card"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_SAMPLES["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(
        len(bytes(map(int, pseudonyms[ip].split(".")))) == 4 for ip in PII_SAMPLES["ip"]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms[ssn])
        for ssn in PII_SAMPLES["ssn"]
    )
    assert re.fullmatch(
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonyms["+1 (866) 555-0627"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for kind in ("card", "iban", "phone", "email"):
        first, second = (
            re.sub(r"\W", "", pseudonyms[value]) for value in PII_SAMPLES[kind][:2]
        )
        assert first.endswith(second)
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_date_pseudonym_preserves_time_of_day(spark, pseudonyms):
    result = pseudonymise(
        documents(spark, [(1, "at 1984-02-29T10:30:00Z")]), "one secret"
    )
    assert result.first().text == f"at {pseudonyms['1984-02-29']}T10:30:00Z"


def test_feistel_cipher_is_permutation_keyed_by_secret_and_domain(spark):
    ciphers = [
        (FeistelCipher("one"), "a"),
        (FeistelCipher("one"), "b"),
        (FeistelCipher("two"), "a"),
    ]
    digits = F.format_string("%03d", "id")
    permuted_df = spark.range(1000).select(
        *(cipher.permute_digits(digits, domain) for cipher, domain in ciphers)
    )
    permutations = set(zip(*collect_tuples(permuted_df.toDF("a", "b", "c"))))
    assert len(permutations) == 3 and all(
        sorted(permutation) == [f"{number:03}" for number in range(1000)]
        for permutation in permutations
    )


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    texts = [
        *make_edge_case_texts(),
        (20, NON_PII_TEXT),
        (21, "1" * 50_000),
        (22, "a." * 50_000),
    ]
    source_df = documents(spark, texts)
    result = pseudonymise(source_df, "one secret")
    assert_rows_equal(
        result.select("doc_id", "text", "findings"), [(*row, []) for row in texts]
    )
    assert_preserves_columns(result, source_df, "findings")
    assert not re.search("Python|Join", get_physical_plan(result))
    assert_rows_equal(pseudonymise(source_df.limit(0), "one secret"), [])


def test_query_replaces_sample_pii_and_preserves_other_documents(spark):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|AKIA\w{16}|[0-9a-f]{18,}"
    )
    folder = data_dir("sf0.01")
    pseudonymised_texts = dict(
        collect_tuples(
            queries.pseudonymised_documents(spark, folder).select("doc_id", "text")
        )
    )
    for doc_id, text in read_corpus_texts(folder):
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in pseudonymised_texts[doc_id] for value in pii_values)
        assert pii_values or pseudonymised_texts[doc_id] == text
