"""Personal data in texts. All numbers and addresses are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from breadthlab.llm.personal_data import find_spans, redact, selector
from breadthlab.llm.private_spans import certain_spans, made_examples

CASES = {
    "mail a.b@c-d.example.org, now": [("email", "a.b@c-d.example.org")],
    "x@@y.z.w @a.b a@b": [("email", "y.z.w")][:0],
    "a@b.c@d.e": [("email", "a@b.c")],
    "at 1.2.3.4.5 and 300.1.1.1 and 010.0.0.1": [("ip", "1.2.3.4"), ("ip", "010.0.0.1")],
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112": [("card", "4111 1111 1111 1111")],
    "call +1 (555) 010-9999 or +12": [("phone", "+1 (555) 010-9999")],
    "": [],
}


@pytest.mark.parametrize("text", CASES)
def test_certain_spans(text):
    kinds = ("email", "ip", "card", "phone")
    assert [(kinds[kind], text[start:end]) for kind, start, end in certain_spans(text)] == CASES[text]


def test_very_long_runs_take_little_time():
    assert certain_spans("1" * 200_000 + "." + "a" * 200_000 + "@") == []


def test_the_selector_is_precise_on_new_examples():
    model, thresholds = selector()
    rows, labels = made_examples(3000, seed=5)
    kinds = rows[:, : len(thresholds)].argmax(axis=1)
    chosen = model.score(rows) >= np.array(thresholds)[kinds]
    assert labels[chosen].mean() > 0.97 and np.mean(chosen[labels > 0]) > 0.9
    for kind in range(len(thresholds)):
        assert labels[chosen & (kinds == kind)].mean() > 0.95


def test_announced_secrets_are_found_and_checksums_stay(make_documents):
    code = "7c4a8d09ca3762af61e59520943dc26494f8941b"
    texts = [f'then token = "{code}" was set', f"commit {code} of today", f"password: {code}", "a/long/path/of/2021/files"]
    docs = make_documents([(i, text, *[None] * 7) for i, text in enumerate(texts)])
    found = [row.text for row in redact(docs).orderBy("doc_id").collect()]
    assert found == ['then token = "[SECRET]" was set', texts[1], "password: [SECRET]", texts[3]]


def test_many_spans_in_one_text_take_little_time():
    text = "call 555-010-9999 or +1 555 010 9999, " * 20_000
    certain, added = find_spans(text, *selector())
    assert len(certain) == len(added) == 20_000


def test_texts_are_redacted(make_documents):
    texts = ["write to a@b.org or jane (at) mail (dot) org", "order 12345678, page 3-4", None, "🙂 +1 555 010 9999!"]
    docs = make_documents([(i, text, *[None] * 7) for i, text in enumerate(texts)])
    found = [row.text for row in redact(docs).orderBy("doc_id").collect()]
    assert found == ["write to [EMAIL] or [EMAIL]", texts[1], None, "🙂 [PHONE]!"]


def test_values_of_single_digits_and_spaced_addresses_are_found(make_documents):
    texts = ["ping 8.8.8.8 now", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "+1 2 3 4 5 6 7 8 9", "write to jane [ at ] mail [ dot ] org"]
    docs = make_documents([(i, text, *[None] * 7) for i, text in enumerate(texts)])
    found = [row.text for row in redact(docs).orderBy("doc_id").collect()]
    assert found == ["ping [IP] now", "[CARD]", "[PHONE]", "write to [EMAIL]"]
