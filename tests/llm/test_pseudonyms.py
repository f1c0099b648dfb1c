"""All personal data and keys in this file are made up for the tests."""

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from evenmeans.llm import queries
from evenmeans.llm.pseudonyms import (
    FeistelCipher,
    get_pii_formats,
    pseudonymize,
    restore,
)
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    physical_plan,
    uses_python_workers,
    with_clashing_columns,
)

KEY = "made up for the test"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_ssn(value):
    return re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value)


def shape(value):
    return re.sub("[a-zà-þ]", "a", re.sub("[A-ZÀ-Þ]", "A", re.sub(r"\d", "9", value)))


VALUES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "4111 1111 1111 1111", passes_luhn),
    ("card", "3782-822463-10005", passes_luhn),
    ("iban", "DE89370400440532013000", is_iban),
    ("iban", "GB82 WEST 1234 5698 7654 32", is_iban),
    ("ssn", "123-45-6789", is_ssn),
    ("ipv4", "192.0.2.17", ipaddress.ip_address),
    ("ipv4", "255.255.99.100", ipaddress.ip_address),
    ("phone", "+1 (017) 555-0113", bool),
    ("phone", "017-555-0113", bool),
    ("phone", "+44 20 7946 0958", bool),
    ("email", "Jo.Doe+34@mail.example.com", bool),
    ("email", "Émilie.Sørå@example.org", bool),
]
DATES = {
    "2021-03-04": "%Y-%m-%d",
    "04.03.2021": "%d.%m.%Y",
    "03/04/2021": "%m/%d/%Y",
    "March 4, 2021": "%B %d, %Y",
    "4 March 2021": "%d %B %Y",
}
NEAR_MISSES = (
    "4111111111111112 DE88370400440532013000 000-45-6789 666-45-6789 256.1.1.1 1.2.3.4.5 "
    "2021-02-30 31.04.2021 version 4.0. a4111111111111111 0.4111111111111111 +12 345 @home "
    "12,345.67 1999"
)


def pseudonymize_texts(spark, texts, key=KEY, operator=pseudonymize, **options):
    docs = documents(spark, list(enumerate(texts)), 1)
    return sorted(operator(docs, key, **options).collect())


def test_feistel_cipher_is_invertible_permutation_of_domain(spark):
    digits = F.array(
        F.col("id") % 3, F.floor(F.col("id") / 3) % 10, F.floor(F.col("id") / 30)
    )
    radices = F.lit([3, 10, 7])
    permuted = FeistelCipher(KEY).permute("t", digits, radices)
    inverted = FeistelCipher(KEY, inverse=True).permute("t", permuted, radices)
    original, encrypted, decrypted = zip(
        *spark.range(210).select(digits, permuted, inverted).collect()
    )
    assert sorted(encrypted) == sorted(original) and decrypted == original
    assert sum(old == new for old, new in zip(original, encrypted)) < 8


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    texts = [value for _, value, _ in VALUES] + list(DATES)
    rows = pseudonymize_texts(
        spark, [*texts, "see (" + "), and (".join(texts) + ").", NEAR_MISSES]
    )
    pseudonyms = {text: row.text for text, row in zip(texts, rows)}

    for (kind, value, is_valid), row in zip(VALUES, rows):
        assert row.pii_kinds == [kind] and row.text != value
        assert shape(row.text) == shape(value) and is_valid(row.text)
    (parsed_date,) = {
        datetime.datetime.strptime(pseudonyms[text], date_format)
        for text, date_format in DATES.items()
    }
    assert parsed_date != datetime.datetime(2021, 3, 4)
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (017) 555-0113"]) == "1" + pseudonyms[
        "017-555-0113"
    ].replace("-", "")
    assert rows[-2].text == "see (" + "), and (".join(pseudonyms.values()) + ")."
    assert (rows[-1].text, rows[-1].pii_kinds) == (NEAR_MISSES, [])


def test_adjacent_values_are_replaced_and_restored_with_key(spark):
    values = [value for _, value, _ in VALUES] + [
        *DATES,
        "1900-01-01",
        "2099-12-31T10:00",
    ]
    pairs = [(first, second) for first in values for second in values]
    texts = [f"é {first} {second}!!" for first, second in pairs]

    pseudonymized = pseudonymize_texts(spark, texts)

    assert [row.text for row in pseudonymized if len(row.pii_kinds) != 2] == []
    assert not any(
        value in row.text for pair, row in zip(pairs, pseudonymized) for value in pair
    )
    restored = pseudonymize_texts(
        spark, [row.text for row in pseudonymized], operator=restore
    )
    assert [row.text for row in restored] == texts
    assert (
        pseudonymize_texts(spark, texts[:1], key="another")[0].text
        != pseudonymized[0].text
    )


def test_slash_separated_dates_support_day_first_format(spark):
    iso_row, slash_row = pseudonymize_texts(
        spark, ["2021-12-25", "25/12/2021"], known=get_pii_formats(day_first=True)
    )
    assert iso_row.text.split("-") == slash_row.text.split("/")[::-1]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_are_unchanged(spark, rows):
    result = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    selected_df = result.select(
        "doc_id", "text", "lang", "source", "record", "pii_kinds"
    )
    assert sorted_rows(selected_df.collect()) == sorted_rows(
        (*row, "extra", []) for row in rows
    )


def test_detects_pii_at_end_of_long_adversarial_text(spark):
    filler = (
        "1" * 200_000
        + " "
        + "a." * 100_000
        + " "
        + "1-" * 100_000
        + " x@"
        + "b." * 50_000
    )
    (row,) = pseudonymize_texts(spark, [filler + " 192.0.2.17"])
    assert row.pii_kinds == ["ipv4"] and row.text.startswith(filler)


def test_query_replaces_only_pii_without_python_workers_or_shuffle(
    spark, larger_data_dir
):
    docs = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    original_texts = dict(docs.select("doc_id", "text").collect())
    result = queries.pseudonymized_documents(spark, larger_data_dir)
    assert not uses_python_workers(result) and "Exchange" not in physical_plan(result)
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    num_replaced = 0
    for row in result.collect():
        matches = re.findall(pii_pattern, original_texts[row.doc_id])
        values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert re.sub(pii_pattern, "", row.text) == re.sub(
            pii_pattern, "", original_texts[row.doc_id]
        )
        num_replaced += len(values)
    assert num_replaced > 20
