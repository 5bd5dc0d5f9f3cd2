"""Secret findings. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import string
import time

from odd_texts import ODD_TEXTS

from spindle.llm.secret_scan import find_secrets, redact, redact_texts, scan, secret_report


def spans(text):
    return [str(f) for f in find_secrets(text)]


def test_fixed_patterns():
    assert spans('x token = "04dbebab91ab85687d33eeaa" y') == ["assign:2:35", "hex:11:35"]
    assert spans("PassWord:abcdef") == ["assign:0:15"]
    assert spans("token=abc") == []
    # a match with too short a value still covers the second name
    assert not any(s.startswith("assign") for s in spans("secret=token:abcdefgh"))
    assert spans("AKIA" + "B" * 16) == ["access:0:20"]
    assert spans("AKIA" + "B" * 15) == []


def test_names_reach_literals():
    text = 'blob = "q9Xz77Lm2PwT4"\nclient_auth = blob\n'
    assert spans(text) == ["literal:8:21"]
    assert redact(text, find_secrets(text)) == 'blob = "[secret]"\nclient_auth = blob\n'
    assert spans('{"dbPwd": "hunter2Hunter2!"}') == ["literal:11:26"]
    for clean in ('title = "q9Xz77Lm2PwT4"', "auth = none", 'pwd: "${DB_PWD}"', "key: the usual words", "a == b", "Note: all is well"):
        assert spans(clean) == [], clean


def secrets(text):
    return [text[f.value:f.end] for f in find_secrets(text)]


def test_lexer():
    whole, halves = ["q9Xz77Lm2PwT4"], ["q9Xz77", "Lm2PwT4"]
    assert secrets('auth_key = "q9Xz77" + "Lm2PwT4"') == halves
    assert secrets("api_key = 'q9Xz77' + 'Lm2PwT4'") == halves
    assert secrets('half = "q9Xz77"\nAUTH: str = half + /* rest */ "Lm2PwT4"') == halves
    assert secrets('private_key = ("q9Xz77"  # one\n    "Lm2PwT4")') == halves
    assert secrets('pwd = """q9Xz77Lm2PwT4"""') == whole
    assert secrets('passphrase = "q9X\\"z77Lm2PwT4"') == ['q9X\\"z77Lm2PwT4']
    # a constant may be defined later, and names may refer to each other
    assert secrets('client_auth = blob\nblob = "q9Xz77Lm2PwT4"') == whole
    assert secrets('a = b\nb = a\nauth = a\nb = "q9Xz77Lm2PwT4"') == whole
    # keys below a telling key, by indentation and in braces
    text = "auth:\n  user: bob\n  value: q9Xz77Lm2PwT4\nother:\n  value: q9Xz77Lm2PwT4"
    assert secrets(text) == whole and spans(text)[0].startswith("literal:27:")
    text = '{"credentials": {"value": "q9Xz77Lm2PwT4"}, "x": {"value": "q9Xz77Lm2PwT4"}}'
    assert secrets(text) == whole and spans(text)[0].startswith("literal:27:")
    assert secrets("Pin: Paris is fine. Paris: q9Xz77Lm2PwT4") == []
    assert secrets('auth = "x"\n"name": "q9Xz77Lm2PwT4"') == []


def test_long_texts_take_linear_time():
    for part in ("a:", 'a="b"+/*', "{", "auth:\n", 'k="""', "w: str ", 'x = "b"\n# c\n'):
        begin = time.process_time()
        find_secrets(part * 50_000)
        assert time.process_time() - begin < 10, part


def test_every_row_has_a_result(make_docs):
    got = {r.doc_id: r for r in scan(make_docs(ODD_TEXTS)).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert got[0].base_sha256 == hashlib.sha256(b"").hexdigest() and got[0].spans == ""
    assert scan(make_docs([])).count() == 0


def test_redaction_keeps_rows_and_clean_texts(make_docs):
    docs = make_docs(["clean text", None, "api_key=abcdef123 rest"])
    got = {r.doc_id: (r.text, r.n_chars) for r in redact_texts(docs).collect()}
    assert got == {0: ("clean text", 10), 1: (None, None), 2: ("api_key=[secret] rest", 21)}


def plain_search(text):
    """(start, kind, end) of the fixed patterns, read character by character."""

    def run(at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    found = []
    lower = "".join(c.lower() if c in string.ascii_uppercase else c for c in text)
    at = 0
    while at < len(text):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if lower.startswith(name, at):
                sign = at + len(name)
                sign = run(sign + (text[sign:sign + 1] in ('"', "'") and sign < len(text)), " ")
                if text[sign:sign + 1] in (":", "=") and sign < len(text):
                    value = run(sign + 1, " ")
                    value += value < len(text) and text[value] in "\"'"
                    end = run(value, string.ascii_letters + string.digits + "+/_.=-")
                    if end > value:
                        if end - value >= 6:
                            found.append((at, 0, end))
                        at = end - 1
                        break
        at += 1
    for kind, begin, allowed, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = run(at + len(begin), allowed) if text.startswith(begin, at) else at
            if end - at >= least:
                found.append((at, kind, end))
            at = end if end > at + len(begin) else at + 1
    return sorted(found)


def test_report_against_plain_search(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = secret_report(spark, sf001).collect()
    assert len(got) == len(texts) and sum(r.n_assign for r in got) > 0
    for r in got:
        found = plain_search(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in found) for kind in range(3))
        written = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
