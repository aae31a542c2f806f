import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parcelyard.llm.credentials import find_secrets, redact_secrets
from parcelyard.llm.queries import secret_spans
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, read_table_rows, values

pytestmark = pytest.mark.usefixtures("without_python_tasks")

# These keys, and all passwords and hosts below, are fake and grant no access.
ACCESS = "AKIA" + "MADEUP00" * 2
BLOB = "MadeUp0+" * 5
HEX = "0123456789abcdef" * 2

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

# Maps each input text to its expected (kind, matched text) pairs.
LINKED_CREDENTIAL_CASES = {
    f"id {ACCESS} key {BLOB} at https://store.example:9000/x": [
        ("access", ACCESS),
        ("blob", BLOB),
        ("endpoint", "store.example:9000"),
    ],
    f"checksum {BLOB} at https://store.example/x": [],
    "db://ann:p$w@db.example/shop": [
        ("account", "ann"),
        ("password", "p$w"),
        ("endpoint", "db.example"),
    ],
    "Server=db.example;Uid=bo;Pwd=abc;": [
        ("endpoint", "db.example"),
        ("account", "bo"),
        ("password", "abc"),
    ],
    "password: abc": [],
    "user: ann\nhost: db.example": [],
    "user: ann\npassword: abc": [("account", "ann"), ("password", "abc")],
    "user: ann\npassword: long-enough": [("account", "ann"), ("assign", "long-enough")],
    "user: ann\r\n \r\npassword: abc": [],
    "[one]\nuser = ann\n[two]\npassword = abc": [],
    "user=far user=near pwd=abc user=later": [
        ("account", "far"),
        ("account", "near"),
        ("password", "abc"),
        ("account", "later"),
    ],
    "host=a.example host=b.example pwd=abc\n\nhost=c.example": [
        ("endpoint", "a.example"),
        ("endpoint", "b.example"),
        ("password", "abc"),
    ],
    f"user={BLOB}": [],
    f"user={HEX}": [("hex", HEX)],
    f"user=ann{' ' * 296}pwd=abc": [("account", "ann"), ("password", "abc")],
    f"user=ann{' ' * 297}pwd=abc": [("account", "ann"), ("password", "abc")],
    f"{BLOB}{' ' * 50_000}{ACCESS}": [("blob", BLOB), ("access", ACCESS)],
    f"😀 pwd=abc{' ' * 295}user=ann": [("password", "abc"), ("account", "ann")],
}


def strong_spans(text: str | None, group: int = 1) -> list[tuple[str, int, int]]:
    matches = (
        (kind, m, min_length)
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *m.span(group))
            for kind, m, min_length in matches
            if len(m[1]) >= min_length
        ),
        key=lambda s: s[1],
    )


def generate_random_texts() -> list[str]:
    rng = random.Random(5)
    fragments = [
        "toKen",
        "api_key",
        "APIKEY",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        " = ",
        '"',
        "'",
        "\n",
        "\n\n",
        "😀é",
    ]
    fragments += [
        "abc",
        "abcdefg",
        "user",
        "://",
        "@",
        HEX[:23],
        HEX,
        ACCESS[:19],
        ACCESS,
        BLOB,
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]


def test_strong_spans_match_reference_regexes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(),
        "token=token=abcdef",
        "token=x token:abcde",
    ]
    actual = values(find_secrets(documents(spark, texts)), "spans", by="doc_id")
    assert [
        [(s.kind, s.start, s.end) for s in spans if s.strong] for spans in actual
    ] == list(map(strong_spans, texts))


def test_weak_matches_require_related_credential_parts(spark):
    rows_by_text = {
        row.text: row
        for row in find_secrets(documents(spark, LINKED_CREDENTIAL_CASES)).collect()
    }
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in row.spans]
        for text, row in rows_by_text.items()
    } == LINKED_CREDENTIAL_CASES
    (credential,) = rows_by_text["db://ann:p$w@db.example/shop"].credentials
    assert [part.kind for part in credential] == ["password", "account", "endpoint"]


def test_links_credential_parts_across_entire_section(spark):
    # Synthetic configuration file.
    template = "[db]\nuser={}\nuser={}\n{gap}pwd={}\n{gap}{gap}user={}\nhost={}\nhost={}\n[mail]\nuser=eve"
    gap = "retries=3\n" * 100
    text = template.format("ann", "bo", "abc", "cy", "a.example", "b.example", gap=gap)
    docs_df = documents(spark, [text])
    (credential,) = find_secrets(docs_df).first().credentials
    assert [text[part.start : part.end] for part in credential] == [
        "abc",
        "bo",
        "a.example",
    ]
    assert redact_secrets(docs_df, "#").first().text == template.format(
        *"######", gap=gap
    )


@pytest.mark.usefixtures("as_if_huge")
def test_redaction_masks_only_secret_spans(spark):
    expected_by_text = {
        f'é😀 token = "{HEX}" end': 'é😀 token = "#" end',
        HEX: "#",
        f"secret=x{HEX}y{ACCESS}z, user: ann": "secret=#, user: #",
        f"é user=a pwd=b {HEX} " * 20_000: "é user=# pwd=# # " * 20_000,
        "password: abc": "password: abc",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [*enumerate(expected_by_text), (1, HEX), (None, HEX)]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    result_df = redact_secrets(docs_df, "#")
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        (doc_id, expected_by_text[text]) for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_spans_match_reference_on_sample_corpus(spark, medium_tables):
    def compute_expected_summary(text: str) -> tuple:
        spans = strong_spans(text, group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = sorted(row[:5] for row in secret_spans(spark, medium_tables).collect())
    assert actual == sorted(
        (row["doc_id"], *compute_expected_summary(row["text"]))
        for row in read_table_rows(medium_tables, "documents")
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😀 Token = "{HEX}"', "user=token=abcdef pwd=x", None]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    expected_strong_spans = ["assign:2:43,hex:11:43", "assign:5:17", ""]
    expected_spans = [
        expected_strong_spans[0],
        "assign:5:17,account:5:17,password:22:23",
        "",
    ]
    digests = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_strong_spans
    )
    actual = values(
        secret_spans(spark, str(tmp_path)), "spans", "base_sha256", by="doc_id"
    )
    assert actual == list(zip(expected_spans, digests))
