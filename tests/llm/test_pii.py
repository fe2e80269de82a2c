"""Test PII detection against a pure-Python reference. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from basketwise.llm.jobs import personal_data_report
from basketwise.llm.pii import find_personal_data, mask_personal_data
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, stored


def digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(numbers):
    return (
        sum(numbers[::-2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), priority, match.end(), pii_type)
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans
    )
    counts = [
        sum(span[3] == pii_type for span in spans) for pii_type in REFERENCE_DETECTORS
    ]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_report_matches_reference_on_sample_data(spark, medium_shop):
    report_df = personal_data_report(spark, medium_shop)
    docs = sorted(stored(medium_shop, "documents", "doc_id", "text"))
    assert rows(report_df.drop("spans")) == [reference_report(*doc) for doc in docs]
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_report_matches_reference_on_fuzzed_input(spark, documents, tmp_path):
    rng = Random(0)
    fragments = [
        *"@.-_+ ()\n😀é09a",
        "a@b.c",
        "1.2.3.4",
        ".256",
        "000000000000001",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "4111111111111112", "99999999999999999999"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(15)))) for n in range(3000)
    ]
    documents(docs).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path))
    assert rows(report_df.drop("spans")) == [reference_report(*doc) for doc in docs]


def test_detection_uses_checksums_and_context_keywords(documents):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000": [],
        "SSN: 219-09-9999": [("ssn", 5, 16, 0.7)],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        f"SSN {'x' * 50} 219-09-9999": [],
        "123456780 is the routing number": [("routing_number", 0, 9, 0.6)],
        "123456789 is the routing number": [],
        "call (555) 010-0199": [("local_phone", 5, 19, 0.7)],
        "call +1 (555) 010-0199": [("phone", 5, 22, 1.0)],
        "10.0.0.1": [("ip", 0, 8, 0.7)],
        "version 10.0.0.1": [("ip", 8, 16, 0.5)],
    }
    results = find_personal_data(
        documents(list(enumerate(expected)), "spans")
    ).collect()
    assert {row.text: list(map(tuple, row.spans)) for row in results} == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(documents):
    expected = {
        "é😀 jo@example.com, 東 10.0.0.1.": "é😀 [EMAIL], 東 [IP].",
        "a@10.0.0.1 and +4111 1111 1117": "[EMAIL] and [PHONE]",
        "4111-1111-1111-1111": "[CARD]",
        "4111-1111-1111-1112 in 2024": "4111-1111-1111-1112 in 2024",
    }
    masked_df = mask_personal_data(documents(list(enumerate(expected))))
    assert rows(masked_df) == list(enumerate(expected.values()))


def test_edge_case_documents_without_pii_are_unchanged(documents):
    docs_df = documents(EDGE_CASE_DOCUMENTS, "spans", "start", "bytes")
    assert rows(mask_personal_data(docs_df)) == rows(docs_df)
    assert rows(find_personal_data(docs_df), "spans") == [([],)] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_personal_data(mask_personal_data(documents([]))).isEmpty()


def test_pathological_inputs_do_not_hang_or_overflow(documents):
    long_runs = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "7" * 300_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é jo@example.com" * 30_000]
    masked_df = mask_personal_data(documents(list(enumerate(texts))))
    assert [text for _, text in rows(masked_df)] == [
        *long_runs,
        "[EMAIL]",
        "é [EMAIL]" * 30_000,
    ]
