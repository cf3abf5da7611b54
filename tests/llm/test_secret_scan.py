"""The automaton and the secret spans against Python's own regular expressions.

All credentials here are made up for the tests.
"""

import random
import re

import pyarrow as pa
import pytest

from loomgraph.llm.automaton import compile_patterns
from loomgraph.llm.secret_scan import BASE_RULES, RULES, matched_rules, scan_secrets

PATTERNS = ["ab+c", "(?:ab|ba){2}", "(?i:key)=[0-9]{3}", "x[a-c]?y", "z{2,4}"]


def test_automaton_reports_every_match_end():
    rng, automaton = random.Random(2), compile_patterns(PATTERNS)
    for _ in range(300):
        text = "".join(rng.choice("abcxyzKEYkey=0123") for _ in range(40))
        state = 0
        for end, byte in enumerate(text.encode(), 1):
            state = automaton.table[state + byte]
            bits = automaton.accepts[state >> 8]
            for rule, pattern in enumerate(PATTERNS):
                ends_here = any(re.fullmatch(pattern, text[start:end]) for start in range(end))
                assert bool(bits >> rule & 1) == ends_here


def test_minimal_automaton_merges_equal_patterns():
    assert len(compile_patterns(["a(b|b)c", "a"]).accepts) == len(compile_patterns(["abc", "a"]).accepts)
    with pytest.raises(ValueError):
        compile_patterns(["^a"])


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(BASE_RULES[k].kind, s, e) for s, k, e in sorted(found)]


def test_spans_and_redaction(spark):
    digest = "0123456789abcdef" * 2
    texts = [f"café Token = \"{digest}\" and AKIAABCDEFGHIJKL12.", "password=short", "secret=token: abcdefghij", None, "",
             f"{digest}{digest}", f"a{digest[:-1]}", "passwd : 'a.b-c/d+e=f_g' api_key=12345678apikey=87654321", "ſecret=12345678",
             "x" * 5000 + "token=abcdefgh", "AKIAAKIAAKIAAKIA AKIASHORT"]
    rng = random.Random(3)
    parts = ["password", "token", "secret", "=", ":", " ", "'", "AKIA", "ABCDEF123456", digest, "abc", "ü", "\n", "deadbeef"]
    texts += ["".join(rng.choice(parts) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = scan_secrets(docs, rules=BASE_RULES, redact="*").orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        spans = [tuple(s) for s in row["secrets"]]
        assert spans == reference_spans(text or "")
        if text is None or not spans:
            assert row["text"] == text
    assert found[0]["text"] == "café *\" and *."
    assert scan_secrets(docs.limit(0)).count() == 0


def test_further_rules_find_issued_tokens():
    texts = ["ghp_" + "a1B2" * 9, "Bearer   abcdefghijklmnopqrstuvwx", "-----BEGIN RSA PRIVATE KEY-----\nMIIEowIBAAKCAQEAabc\n", "bearer of news"]
    automaton = compile_patterns([r.core for r in RULES])
    kinds = [{RULES[i].kind for i in range(len(RULES)) if bits >> i & 1} for bits in matched_rules(pa.array(texts), automaton).tolist()]
    assert [k & {"issued", "bearer", "private"} for k in kinds[:3]] == [{"issued"}, {"bearer"}, {"private"}]
