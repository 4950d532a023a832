"""Pseudonyms keep format and links, and can be undone. All personal data here is made up for the tests."""

import ipaddress
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, size

from lakesift.llm.feistel import permute
from lakesift.llm.pseudonyms import pseudonymize
from lakesift.llm.queries import pseudonymized_documents
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, load_sample_rows

SECRET = "made-up secret"
VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "bank_account",
    "DE89 3704 0044 0532 0130 00": "bank_account",
    "GB82 WEST 1234 5698 7654 32": "bank_account",
    "FR14 2004 1010 0505 0001 3M02 606": "bank_account",
    "NO9386011117947": "bank_account",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+1 (136) 555-0199": "phone",
    "+442079460123": "phone",
    "123-45-6789": "social_security",
    "192.0.2.44": "ip_address",
    "1984-02-29": "date",
    "1984/02/29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "Jo.Doe+7@mail.example.com": "email",
}
NON_PII_LOOKALIKES = [
    *[
        "4111111111111112",
        "14111111111111111111111",
        "x4111111111111111",
        "0.4111111111111111",
        "666-45-6789",
    ],
    *[
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "1985-02-29",
        "13/01/1984",
        "1899-12-31",
        "100 200 3000",
        "a@b",
    ],
    *[
        "DE88370400440532013000",
        "DE8937040044053201300",
        "XX89370400440532013000",
        "February 30, 1984",
        "May 1984",
    ],
]


def run_pseudonymize(spark, texts, secret=SECRET, **options):
    return (
        pseudonymize(corpus(spark, enumerate(texts)), secret, **options)
        .orderBy("doc_id")
        .collect()
    )


def to_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(number):
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_mod_97(iban):
    return (
        int(
            "".join(str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4])
        )
        % 97
        == 1
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = run_pseudonymize(spark, VALUES)
    assert [row.replaced for row in rows] == [[kind] for kind in VALUES.values()]
    return {value: row.text for value, row in zip(VALUES, rows)}


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = sorted(map(list, product(range(3), range(7), range(1), range(10))))
    radices, key = lit([3, 7, 1, 10]), lit("key")
    digits_df = spark.createDataFrame(
        [(digits,) for digits in domain], "digits array<int>"
    )
    permuted_df = digits_df.withColumn("moved", permute(col("digits"), radices, key))
    rows = permuted_df.withColumn(
        "back", permute(col("moved"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.moved for row in rows) == domain and all(
        row.back == row.digits for row in rows
    )
    assert sum(row.moved == row.digits for row in rows) < 10


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    assert all(
        new != old and to_format_mask(new) == to_format_mask(old)
        for old, new in pseudonyms.items()
    )
    assert all(
        passes_luhn(new) and new[0] == old[0]
        for old, new in pseudonyms.items()
        if VALUES[old] == "card"
    )
    assert all(
        passes_mod_97(new)
        for old, new in pseudonyms.items()
        if VALUES[old] == "bank_account"
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.44"])
    assert pseudonyms["+442079460123"].startswith("+44")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert re.findall(r"\d+", pseudonyms["+1 (212) 555-0142"])[1:] == pseudonyms[
        "212.555.0142"
    ].split(".")
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "02/29/1984": "%m/%d/%Y",
        "29.02.1984": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_month_name_and_numeric_dates_get_consistent_pseudonyms(spark):
    def format_date_variants(date):
        return f"{date:%Y-%m-%d} is {date:%B} {date.day}, {date.year} or {date.day} {date:%B %Y}."

    texts = [
        format_date_variants(datetime(1900, 1, 1) + timedelta(days))
        for days in [*range(0, 73_049, 997), 73_048]
    ]
    pseudonymized = [row.text for row in run_pseudonymize(spark, texts)]
    assert all(
        new != old and new == format_date_variants(datetime.fromisoformat(new[:10]))
        for old, new in zip(texts, pseudonymized)
    )
    assert [
        row.text for row in run_pseudonymize(spark, pseudonymized, restore=True)
    ] == texts


def test_replaces_and_restores_pii_anywhere_in_text(spark, pseudonyms):
    def build_text(values):
        return (
            f"é😀 {prose(1, 30_000)}\n"
            + "; ".join(f"({value})" for value in values)
            + f" {next(iter(values))}."
        )

    (row,) = run_pseudonymize(spark, [build_text(VALUES)])
    assert row.text == build_text(pseudonyms.values())
    assert run_pseudonymize(spark, [row.text], restore=True)[0].text == build_text(
        VALUES
    )
    assert (
        run_pseudonymize(spark, [build_text(VALUES)], secret="another made-up secret")[
            0
        ].text
        != row.text
    )


def test_ignores_lookalikes_and_unselected_pii_kinds(spark):
    assert [
        (row.text, row.replaced) for row in run_pseudonymize(spark, NON_PII_LOOKALIKES)
    ] == [(text, []) for text in NON_PII_LOOKALIKES]
    assert run_pseudonymize(spark, ["192.0.2.44 1984-02-29"], kinds=["date"])[
        0
    ].replaced == ["date"]


def test_distinct_values_never_collide(spark):
    rows = run_pseudonymize(
        spark,
        [
            " ".join(f"1.2.{third}.{fourth}" for third in range(10))
            for fourth in range(120)
        ],
    )
    assert len({address for row in rows for address in row.text.split()}) == 1200


def test_edge_case_rows_and_empty_table_pass_through(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    result_df = pseudonymize(
        docs_df.withColumn("replaced", lit(1)).withColumn("outcome", lit(1)), SECRET
    )
    assert sort_rows(result_df.drop("replaced", "outcome").collect()) == sort_rows(
        docs_df.collect()
    )
    assert (
        result_df.where(size("replaced") == 0).count() == len(EDGE_CASE_ROWS)
        and run_pseudonymize(spark, []) == []
    )
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")


def test_replaces_pii_in_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    result_df = pseudonymized_documents(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    texts = {row.doc_id: row.text for row in result_df.collect()}
    n_pii_values = 0
    for doc_id, text in load_sample_rows(sample_dir):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert to_format_mask(texts[doc_id]) == to_format_mask(text) and (
            texts[doc_id] == text
        ) == (not pii_values)
        assert not any(value in texts[doc_id] for value in pii_values)
        n_pii_values += len(pii_values)
    assert n_pii_values > 10
