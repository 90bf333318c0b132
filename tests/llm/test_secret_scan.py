import random

from spokeflow.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.compare import assert_rows_equal
from tests.llm.brute_force import find_base_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df_with_conflicting_columns

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars INT"
# All credentials in this file are synthetic test data.
HEX = "0123456789abcdef" * 2
COPIED, OWNED = "Zq81mmVx03Lp", "Kd93nnWy14Mq"


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEF123456",
        HEX,
        HEX[:16],
    ]
    parts += ["short", " ", "\n", "😀"]
    texts = [
        *("".join(rng.choices(parts, k=40)) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        "é " * 300_000 + f"{HEX} " * 2_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, HEX)]
    scanned_rows = scan_secrets(
        make_df_with_conflicting_columns(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    ).collect()
    actual = [
        (doc_id, [(finding.kind, finding.start, finding.end) for finding in findings])
        for doc_id, findings in scanned_rows
    ]
    assert_rows_equal(
        actual, [(doc_id, find_base_secrets(text)) for doc_id, text in rows]
    )


def test_example_classification_depends_on_distinct_owners_not_copy_count(spark):
    rows = [
        (doc_id, f"token={COPIED}", [None, "a", "b"][doc_id % 3]) for doc_id in range(6)
    ]
    rows += [(doc_id, f"secret: '{OWNED}'", "a") for doc_id in range(10, 40)] * 2
    rows += [(50, "password=your_password", "c"), (51, "password=00000000", "c")]
    classifications = {
        finding[-3:]
        for _, findings in scan_secrets(
            make_df_with_conflicting_columns(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
        ).collect()
        for finding in findings
    }
    assert classifications == {
        (3, 6, "example"),
        (1, 30, "live"),
        (1, 1, "placeholder"),
    }


def test_redacts_only_live_secrets(spark):
    key_file = f"-----BEGIN PRIVATE KEY-----\n{COPIED * 6}\n-----END PRIVATE KEY-----"
    redactions = {
        f'😀 token = "{HEX}.tail" and {HEX[::-1]}': '😀 token = "<SECRET>" and <SECRET>',
        f"db://me:{OWNED}@host ghp_{OWNED * 3}": "db://me:<SECRET>@host <SECRET>",
        key_file: "-----BEGIN PRIVATE KEY-----\n<SECRET>-----END PRIVATE KEY-----",
    }
    texts = [*redactions, *EDGE_CASE_TEXTS, f"token={COPIED}", f"token={COPIED}"]
    documents_df = make_df_with_conflicting_columns(
        spark,
        [(None, text, f"owner {i}", -1) for i, text in enumerate(texts)],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    redacted_df = redact_secrets(
        documents_df, OwnershipConfig(min_owners=2, min_repositories=2)
    )
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [
        (redactions[text], len(redactions[text])) if text in redactions else (text, -1)
        for text in texts
    ]
    assert_rows_equal(redacted_df.select("text", "n_chars"), expected)
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()


def test_redacts_secrets_at_any_offset_in_very_long_text(spark):
    rng = random.Random(1)
    fillers = [
        "".join(rng.choices("é😀 \r\n", k=rng.choice([1, 40, 480, 512, 1100])))
        for _ in range(3_000)
    ]
    texts = [
        HEX.join(["", *fillers, ""]),
        *(" " * padding + HEX for padding in (479, 480, 481, 511, 512)),
    ]
    redacted_df = redact_secrets(
        make_df_with_conflicting_columns(
            spark,
            [(doc_id, text, "a", 0) for doc_id, text in enumerate(texts)],
            DOCUMENTS_WITH_SOURCE_SCHEMA,
        )
    )
    assert [row["text"] for row in sorted(redacted_df.collect())] == [
        text.replace(HEX, "<SECRET>") for text in texts
    ]


def test_handles_empty_input(spark):
    assert (
        redact_secrets(
            make_df_with_conflicting_columns(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)
        ).count()
        == 0
    )
