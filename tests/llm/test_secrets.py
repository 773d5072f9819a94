"""Secrets in plain and encoded text.  All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import re
import subprocess
import sys
from urllib.parse import quote

import pytest

from aerograph.llm.secrets import PIECE, find_secrets, redact_secrets, secret_spans

KEY = "AKIA" + "B2" * 8
PLAIN = f"x password = 'hunter22' and {KEY} or {'0af' * 9} end"


def found(text):
    return {(kind, text[a:b]) for kind, a, b, _ in secret_spans(text)}


def test_plain_kinds_and_spans():
    assert found(PLAIN) == {("assign", "password = 'hunter22"), ("access", KEY), ("hex", "0af" * 9)}
    assert secret_spans("token: abc") == [] == secret_spans("") == secret_spans(None)
    # A short value is used up, so what follows it is not read as a new assignment.
    assert secret_spans("secret=token: abcdefgh") == []


def test_plain_kinds_match_a_direct_reading():
    direct = re.compile(r"[0-9a-f]+")
    text = f"{'ab' * 11} {'cd' * 12} {'ef' * 40}"
    want = [m.span() for m in direct.finditer(text) if len(m[0]) >= 24]
    assert [(a, b) for _, a, b, _ in secret_spans(text)] == want


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(base64.b64encode(s.encode())).decode(),
    lambda s: quote(base64.b64encode(s.encode()).decode(), safe=""),
])
def test_encoded_secret_takes_the_span_of_its_code(wrap):
    code = wrap(f"here is token={'q7' * 6}!")
    spans = secret_spans(f"è one {code} two")
    assert len(spans) == 1 and spans[0][0] == "assign" and spans[0][3] >= 1
    assert 6 <= spans[0][1] < spans[0][2] <= 6 + len(code)


def test_every_copy_of_an_encoded_secret_is_found(spark):
    code = base64.b64encode(b"the password=hunter2222").decode()
    for copy in (code, quote(code, safe="")):
        text = f"a {copy} b {copy} c"
        assert [text[start:start + 8] for _, start, _, _ in secret_spans(text)] == [code[:8]] * 2
    docs = spark.createDataFrame([(f"a {code} b {code} c",)], "text string")
    assert redact_secrets(docs).first().text == "a [secret] b [secret] c"


def test_encoded_text_may_start_like_compressed_data():
    code = base64.b64encode(b"x-api-key: token=abcdef123456").decode()
    assert secret_spans(code) == [("assign", 0, len(code), 1)]


@pytest.mark.parametrize("mark", ["\u00a0", "\u202f", "\u3000", "\u00ad", "\u200b", "\f", "\x1b[31m", "\0"])
def test_unprintable_characters_hide_no_secret(mark):
    code = base64.b64encode(f"voici{mark}: token=abcdef123456".encode()).decode()
    assert secret_spans(code)[0][0] == "assign"


@pytest.mark.parametrize("width", [64, 70, 76])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_code_is_one_run(width, end, pack):
    for filler in range(60, 140):
        plain = " ".join(str(i * i) for i in range(filler)) + " token=abcdef123456"
        code = base64.b64encode(pack(plain.encode())).decode()
        code = end.join(code[i:i + width] for i in range(0, len(code), width))
        for after in ("", "\n", " two", "\n-----"):
            (kind, start, stop, _), = secret_spans(f"one\n{code}{after}")
            assert (kind, start) == ("assign", 4) and stop == 4 + len(code)


def test_codes_on_lines_of_their_own_are_all_found():
    for secret in (b"token=abcdef123456", b"the token=abcdef123456", b"a token=abcdef123456"):
        for pack in (bytes, gzip.compress):
            code = base64.b64encode(pack(secret)).decode().rstrip("=")
            text = f"{code}\n{code}\nend"
            covered = {i for _, start, end, _ in secret_spans(text) for i in range(start, end)}
            assert covered >= set(range(len(code))) | set(range(len(code) + 1, 2 * len(code) + 1))


def test_large_layer_that_stops_inside_a_character():
    plain = "token=abcdef123456\n" + "é\n\n" * PIECE + "é" * 9
    for shift in range(2):
        code = base64.b64encode(gzip.compress((" " * shift + plain).encode())).decode()
        assert secret_spans(code) == [("assign", 0, len(code), 1)]


@pytest.mark.parametrize("before", ["https://example.org/cb/", "id_", "a/", "ab/", "abc/", "x-", "x-y-", "a/b_c-"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_code_behind_a_path_or_name_is_found(before, pack):
    code = base64.b64encode(pack(b"the password=hunter2222")).decode()
    text = f"see {before}{code} there"
    (kind, start, end, _), = secret_spans(text)
    assert kind == "assign" and start <= 4 + len(before) and end == len(text) - len(" there")


@pytest.mark.parametrize("filler", ["word (and) more\n", "word and more\n", "0123456789-"])
def test_secret_far_behind_in_compressed_data(filler):
    plain = filler * (5 * PIECE // len(filler)) + " token=abcdef123456 "
    code = base64.b64encode(gzip.compress(plain.encode()) + gzip.compress(b"password=hunter2222")).decode()
    # Such uniform data have long runs of hex digits in their code too.
    assert [span for span in secret_spans(f"a {code} b") if span[0] == "assign"] == [("assign", 2, 2 + len(code), 1)]


MANY_RUNS = """
import base64, gzip, resource
from aerograph.llm.secrets import secret_spans
runs = [base64.b64encode(gzip.compress((f"{i} filler, " * 300_000 + "token=abcdef123456").encode())).decode() for i in range(20)]
text = " ".join(f"{runs[i % 20]}" for i in range(40)) + " 100%25 "
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
found = [span for span in secret_spans(text) if span[0] == 'assign']
print(len(found), (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def test_many_packed_runs_take_little_memory():
    done = subprocess.run([sys.executable, "-c", MANY_RUNS], capture_output=True, text=True, check=True)
    found, megabytes = map(int, done.stdout.split())
    assert found == 40 and megabytes < 200


def test_escapes_map_to_their_characters():
    text = "é passw%6Frd=%61bcdefg tail"
    (kind, start, end, depth), = secret_spans(text)
    assert (kind, text[start:end], depth) == ("assign", "passw%6Frd=%61bcdefg", 1)
    code = "".join(f"\\u{ord(c):04x}" for c in KEY)
    (kind, start, end, _), = secret_spans(f"a {code} b")
    assert (kind, start, end) == ("access", 2, 2 + len(code))


def test_table_keeps_rows_and_columns(spark):
    rows = [(1, PLAIN, "a"), (1, PLAIN, "a"), (None, None, None), (2, "", "b"), (3, "clean " * 20000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = {(r.doc_id, len(r.secrets)) for r in find_secrets(docs).collect()}
    assert got == {(1, 3), (None, 0), (2, 0), (3, 0)}
    clean = sorted(redact_secrets(docs).collect(), key=str)
    assert [r.text for r in clean if r.doc_id == 1] == ["x [secret]' and [secret] or [secret] end"] * 2
    assert {r.text for r in clean if r.doc_id != 1} == {None, "", "clean " * 20000}
    assert redact_secrets(docs.limit(0)).count() == 0
