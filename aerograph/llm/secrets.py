"""Secrets in texts, also behind layers of encoding.

Each text starts a worklist.  Every layer taken from it is searched for
secrets, and the runs in it that decode - percent signs, ``\\u`` and ``\\x``
escapes, base64, gzip and zlib data - are new layers, until none is left.  They
are unfolded one at a time, the latest first, and compressed ones in pieces, so
memory holds one piece per level of nesting, however much a text unfolds to.  A
run is decoded once for each place in the original text, so every copy of a
secret is found, and the list ends even where decoding runs in a circle.  Each
layer remembers which characters of the original text its own characters come
from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

ESCAPES = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2}|={1,2})")
PACKED = re.compile(r"(?:(?<=[+/])|^)(?:H4sI|eAE|eF4|eJw|eNo)")  # how gzip and zlib data start in base64
READABLE = re.compile(rb"[\t\r\n\x20-\x7e]{12,}")  # no secret and no encoded run is shorter
PIECE = 1 << 22  # bytes of compressed data unfolded at a time
BETWEEN = ",;()[]{}<>!?|\t"  # characters that lie in no secret and in no encoded run
OVERLAP = 1 << 12

SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"


def matches(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret written plainly in ``text``."""
    low, found = text.lower(), []
    if any(word in low for word in ASSIGN_WORDS):
        found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def unescaped(text: str) -> tuple[str, np.ndarray] | None:
    """``text`` without one level of escapes, and the start in ``text`` of each character of it.

    Percent signs that spell no valid UTF-8 stay; None if nothing decodes.
    """
    out, origin, at = [], [], 0
    for code in ESCAPES.finditer(text):
        try:
            plain = bytes.fromhex(code[1].replace("%", "")).decode() if code[1] else chr(int(code[2] or code[3], 16))
        except UnicodeDecodeError:
            continue
        out += [text[at:code.start()], plain]
        origin.append(np.arange(at, code.start(), dtype=np.int32))
        bytes_before = np.cumsum([0, *(len(c.encode()) for c in plain[:-1])]) if code[1] else np.zeros(1, np.int32)
        origin.append((code.start() + 3 * bytes_before).astype(np.int32))
        at = code.end()
    if not at:
        return None
    origin.append(np.arange(at, len(text), dtype=np.int32))
    return "".join(out) + text[at:], np.concatenate(origin)


def opens_text(line: str) -> bool:
    """Whether a line of base64 can be the first of a longer text or of compressed data."""
    data = base64.b64decode(line[:len(line) // 4 * 4], b"-_" if "-" in line or "_" in line else None)
    try:
        return compressed(data) or bool(codecs.getincrementaldecoder("utf-8")().decode(data))
    except UnicodeDecodeError:
        return False


def encoded_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every base64 run, and of every block of lines that one run may be wrapped over.

    All lines of a block but the last are equally long.  What follows them may
    be the last line or a word of its own, so a block is given with and without it.
    """
    done = 0
    for run in BASE64.finditer(text):
        start, end = run.span()
        line = NEXT_LINE.match(text, end) if start >= done and run[0][-1] != "=" else None
        if line and opens_text(run[0]):
            done = end
            while line and len(line[1]) == end - start and line[1][-1] != "=":
                done = line.end()
                line = NEXT_LINE.match(text, done)
            if line and len(line[1]) <= end - start:
                yield start, line.end()
            if done > end:
                yield start, done
        yield start, end


def compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"


def unfolded(data: bytes) -> Iterator[str]:
    """The text of gzip or zlib data, in pieces that cut no secret and no encoded run.

    Should 16 MiB of it hold none of the characters of ``BETWEEN``, the pieces
    overlap instead.  Damaged data give what can be read of them.
    """
    decode, text = codecs.getincrementaldecoder("utf-8")("replace").decode, ""
    layer = zlib.decompressobj(47)
    while data:
        try:
            text += decode(layer.decompress(data, PIECE))
        except zlib.error:
            break
        data = layer.unconsumed_tail
        if layer.eof:  # another part may follow
            data, layer = layer.unused_data, zlib.decompressobj(47)
        if len(text) >= PIECE:
            cut = max(text.rfind(c) for c in BETWEEN)
            if cut > 0:
                yield text[:cut]
                text = text[cut:]
            elif len(text) >= 4 * PIECE:
                yield text
                text = text[-OVERLAP:]
    if text:
        yield text


def contents(run: str, aligned: bool) -> Iterator[str]:
    """The texts that a base64 run may hold, unfolded if they are compressed.

    Letters, slashes and dashes before the code, as in a path or a name, look like
    a part of it.  So it is also read from behind each of them, which comes down to
    four ways of grouping its characters.  An ``aligned`` run is known to start with
    the code and to hold UTF-8.
    """
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    if aligned and len(run) % 4 == 1:  # no code ends like this, so the last line is none of it
        return

    def decoded(start: int) -> bytes:
        code = run[start:]
        return base64.b64decode(code[:-1] if len(code) % 4 == 1 else code + "=" * (-len(code) % 4))

    for start in PACKED.finditer(run):
        yield from unfolded(decoded(start.start()))
    starts = {0}
    for sign in re.finditer(r"[+/]", "" if aligned else run):
        starts.add(sign.end() % 4)
        if len(starts) == 4:
            break
    for start in sorted(starts):
        data = decoded(start)
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = data.decode("utf-8", "replace") if not aligned and READABLE.search(data) else ""
        if text:
            yield text


def secret_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, depth)`` of every secret, by start and kind.

    Positions are code points of ``text``, the end exclusive.  Depth 0 is written
    plainly; a deeper secret takes the span of the encoded characters it lies in.
    """
    found: dict[tuple[int, int, str], int] = {}
    seen: set[tuple[bytes, int]] = set()  # encoded runs and where they start in the original
    blocks: set[tuple[int, int]] = set()  # spans of wrapped runs

    def searched(layer: str, origin: np.ndarray | None, whole: tuple[int, int], depth: int) -> Iterator[tuple]:
        """Note the secrets of a layer and give the layers within it.

        A layer has either each character's start in the original or one span for all.
        """
        def spot(a: int, b: int) -> tuple[int, int]:
            if not depth:
                return a, b
            return (int(origin[a]), int(origin[b]) if b < len(origin) else whole[1]) if origin is not None else whole

        for start, end, kind in matches(layer):
            found.setdefault((*spot(start, end), kind), depth)
        if "%" in layer or "\\" in layer:
            plain = unescaped(layer)
            if plain:
                places = plain[1] if not depth else None if origin is None else origin[plain[1]]
                yield plain[0], places, whole, depth + 1
        for start, end in encoded_runs(layer):
            span, run = spot(start, end), layer[start:end]
            wrapped = "\n" in run
            if wrapped:
                run = run.replace("\r", "").replace("\n", "")
                blocks.add(span)
            key = (hashlib.blake2b(run.rstrip("=").encode(), digest_size=16).digest(), span[0])
            if key not in seen:
                seen.add(key)
                for plain in contents(run, wrapped):
                    yield plain, None, span, depth + 1

    work = [searched(text or "", None, (0, len(text or "")), 0)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        else:
            work.append(searched(*layer))
    if blocks:  # a line of a wrapped run is no find of its own beside the whole run
        reach = dict.fromkeys(KINDS, 0)
        for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
            if found[start, end, kind] and end <= reach[kind]:
                del found[start, end, kind]
            elif (start, end) in blocks:
                reach[kind] = end
    order = sorted(found.items(), key=lambda x: (x[0][0], KINDS.index(x[0][2]), x[0][1]))
    return [(kind, start, end, depth) for (start, end, kind), depth in order]


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with ``spans_col``: kind, start, end and encoding depth of each secret of the text.

    NULL and empty texts have an empty list.  A column already named
    ``spans_col`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(secret_spans)

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of the text replaced by ``mask``; overlapping ones become one mask.

    NULL texts stay NULL; texts without secrets stay as they are.
    """
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def clean(text: str | None) -> str | None:
            out, at = [], 0
            for _, start, end, _ in secret_spans(text):
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return "".join(out) + text[at:] if at else text

        for batch in texts:
            yield batch.map(clean)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plain secrets by kind, a digest of their spans, and all spans, encoded ones included."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                                     F.sha2(joined(plain), 256).alias("base_sha256"), joined("secrets").alias("spans"))
