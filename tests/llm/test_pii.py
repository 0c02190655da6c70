"""Test PII detection and redaction against reference regexes. All names and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandprep.llm import queries
from demandprep.llm.pii import find_pii, redact_documents
from demandprep.llm.quality import QualityRules, filter_documents
from tests.llm.odd_corpus import make_documents_table
from tests.llm.support import count_rows
from tests.support import make_df

FRAGMENTS = [
    *(
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "(",
        ")",
        "\n",
        "é",
        "😀",
        "٣",
        "0",
        "7",
        "255",
        "256",
    ),
    *(
        "b@c.d",
        "1.2.3.4",
        "0001.2",
        "4111111111111111",
        "4222 2222 2222 2",
        "+44 20 7946",
        "555-0100",
    ),
]
ADVERSARIAL_TEXTS = [
    "a@b.c_d@e.f a@b.c@d.e",
    "1.2.3.4.5.6.7.8 999.1.1.1.1 1.1.1.00000000000000000000255",
    "1 " * 30_000,
    "a@" + "b." * 30_000,
    "+" + "(1" * 30_000,
    "😀 a@b.c 7 " * 5_000,
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(n * (1 + position % 2), 10))
            for position, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
ADJACENT_PII_RULES = {
    "adjoining_card": (
        r"(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|(?<![0-9])[0-9]{13,19}(?=[ -][0-9])",
        PII_RULES["card"][1],
    ),
    "adjoining_phone": (
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?=[ ().-]+[0-9])",
        PII_RULES["phone"][1],
    ),
}


def make_texts_df(spark, texts):
    return make_df(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(
        1
    )


def test_detected_spans_match_reference_regexes(spark, corpus, tmp_path):
    def find_spans_by_kind(text, rules):
        return [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in rules.items()
        ]

    def build_expected_row(row):
        spans = find_spans_by_kind(row["text"], PII_RULES)
        adjacent_spans = find_spans_by_kind(row["text"], ADJACENT_PII_RULES)
        digest = hashlib.sha256(",".join(chain(*spans)).encode()).hexdigest()
        return (
            row["doc_id"],
            *map(len, spans),
            digest,
            ",".join(chain(*spans, *adjacent_spans)),
        )

    rng = random.Random(5)
    texts = ADVERSARIAL_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)
    ]
    rows = corpus + [{"doc_id": 1000 + n, "text": text} for n, text in enumerate(texts)]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    actual = count_rows(queries.personal_data(spark, str(tmp_path)))
    assert actual == Counter(map(build_expected_row, rows))
    assert min(sum(row[column] for row in actual) for column in range(1, 5)) > 50


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 4, 31, 0.9)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "my SSN: 219-09-9999": [("ssn", 8, 19, 0.8)],
        "219-09-9999": [],
        "ssn 666-09-9999": [],
        "Teléfono (212) 555-0100": [("local_phone", 9, 23, 0.8)],
        "hotel 212-555-0100": [],
        "call +1 (212) 555-0100": [("phone", 5, 22, 1.0)],
        "4111 1111 1111 1111 09/27": [("adjoining_card", 0, 19, 0.7)],
        "4111111111111112 5555555555554444": [("adjoining_card", 17, 33, 0.7)],
        "order 4111111111111111 5555555555554445": [("adjoining_card", 6, 22, 0.4)],
        "version 1.2.3.4": [("ip", 8, 15, 0.3)],
        "1.2.3.4 is the client": [("ip", 0, 7, 1.0)],
        "a" * 500_000 + " " + "1" * 500_000: [],
    }
    actual = find_pii(make_texts_df(spark, cases)).collect()
    assert [list(map(tuple, row.spans)) for row in actual] == list(cases.values())


def test_context_window_spans_adjacent_matches_and_is_bounded(spark):
    pair = "212-555-0100, 212-555-0101"
    cases = {
        f"Phone: {pair}": "Phone: [PHONE], [PHONE]",
        "SSN: 219-09-9999, 219-09-9998": "SSN: [SSN], [SSN]",
        f"fax {'😀' * 22}{pair}": f"fax {'😀' * 22}[PHONE], [PHONE]",
        f"fax {'😀' * 23}{pair}": f"fax {'😀' * 23}[PHONE], 212-555-0101",
        f"{pair}{'😀' * 22} fax": f"[PHONE], [PHONE]{'😀' * 22} fax",
        f"{pair}{'😀' * 23} fax": f"212-555-0100, [PHONE]{'😀' * 23} fax",
    }
    assert [
        row.text for row in redact_documents(make_texts_df(spark, cases)).collect()
    ] == list(cases.values())
    version_row = find_pii(make_texts_df(spark, ["version 1.2.3.4, 1.2.3.5"])).first()
    assert [span.score for span in version_row.spans] == [0.3, 0.3]


def test_redacts_spans_and_merges_overlaps(spark):
    cases = {
        None: None,
        "": "",
        "nothing 12 here": "nothing 12 here",
        "a@b.c": "[EMAIL]",
        "﻿😀 +1 555 555 0100﻿ é a@b.c!": "﻿😀 [PHONE]﻿ é [EMAIL]!",
        "root@10.0.0.1.example and 10.0.0.2": "[EMAIL] and [IP]",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "Your order was paid with 4111 1111 1111 1111 09/27": "Your order was paid with [CARD] 09/27",
        "invoice 7 4111111111111111": "invoice 7 [CARD]",
        "+1 (212) 555-0100 192.0.2.100 4111111111111111": "[PHONE] [IP] [CARD]",
        "😀 a@b.c " * 5_000: "😀 [EMAIL] " * 5_000,
    }
    assert [
        row.text for row in redact_documents(make_texts_df(spark, cases)).collect()
    ] == list(cases.values())


def test_redaction_preserves_other_rows_and_avoids_python_udfs_and_shuffles(
    corpus, documents, capsys
):
    redacted_df = redact_documents(documents)
    assert redacted_df.dtypes == documents.dtypes
    before = Counter((row["doc_id"], row["text"], row["n_chars"]) for row in corpus)
    after = count_rows(redacted_df, "doc_id", "text", "n_chars")
    assert sorted(doc_id for doc_id, _, _ in before - after) == [308, 309]
    assert [len(text) == n_chars for _, text, n_chars in after - before] == [True, True]
    redacted_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_redacts_credentials_by_prefix_or_preceding_keyword(spark):
    # These credentials are synthetic test data.
    digest = "0123456789abcdef" * 2
    cloud_key = "AKIA" + "X" * 16
    cases = {
        f'token = "{digest}"': 'token = "[SECRET]"',
        f"release API_KEY={digest.upper()}": "release API_KEY=[SECRET]",
        f"commit {digest}": f"commit {digest}",
        f"the key word is {'long' * 10}": f"the key word is {'long' * 10}",
        f"order {cloud_key}, ghp_{digest}.": "order [SECRET], [SECRET].",
    }
    assert [
        row.text for row in redact_documents(make_texts_df(spark, cases)).collect()
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("own", "expected"), [("'a'", "a"), ("array(1)", [1]), ("0Y", None), ("0", 200)]
)
def test_updates_length_column_only_for_integer_types(spark, own, expected):
    documents = make_texts_df(spark, ["x" * 200]).withColumns(
        {"source": F.lit("web"), "n_chars": F.expr(own)}
    )
    assert redact_documents(documents).first().n_chars == expected
    assert (
        filter_documents(documents, QualityRules(min_words=1)).first().n_chars
        == expected
    )
