"""Secret scans: fixed patterns, and strings that compression can't explain.

Next to well-known shapes (assignments to password-like names, access keys,
long hex strings) a scan reports strings in a sensitive context that look
random.  A candidate's novelty is the number of bytes it adds to the compressed
size of the text around it, with a dictionary of common identifiers loaded into
the compressor.  Names, paths and repeated placeholders compress well; keys don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import texts_of

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Strings that are long enough to hold a key.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Words of a name, as case and marks divide it.
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words that make their surroundings sensitive.
SENSITIVE = re.compile(
    r"passw|passphrase|secret|token|credential|private|signature|bearer|auth|api.?key|access.?key|login", re.I | re.ASCII)

# Identifiers that code and settings files use all the time; they prime the compressor.
IDENTIFIERS = (
    "password passwd secret token api_key apiKey access_key accessKeyId client_id client_secret "
    "authorization Authorization: Bearer credentials private_key public_key signature session_id sessionId "
    "username user_name config settings environment process.env os.environ getenv localhost 127.0.0.1 "
    "http:// https:// www. .com/ /usr/local/bin /home/user/ /var/lib/ index.html application/json "
    "function return import from class def self this null None true false undefined example changeme "
    "your_api_key_here YOUR_SECRET_TOKEN xxxxxxxxxxxxxxxx 0000000000000000 1234567890 0123456789abcdef "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
)


def reads_as_name(string: str) -> bool:
    """Whether a string without digits has words of usual length; long names add as many compressed bytes as keys."""
    parts = _PART.findall(string)
    return not any(c.isdigit() for c in string) and sum(map(len, parts)) >= 3.5 * len(parts)


class SecretScanner:
    """Finds ``(start, end, kind)`` spans, in code points with the end exclusive.

    ``context`` characters on either side of a candidate are what it is
    compressed with and where a sensitive word must stand; it is reported if it
    adds at least ``novelty`` compressed bytes per character.
    """

    def __init__(self, context: int = 80, novelty: float = 0.6, identifiers: str = IDENTIFIERS):
        self.context, self.novelty = context, novelty
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(
            level=3, dict_data=primed, write_content_size=False, write_dict_id=False).compress

    def added_bytes(self, around: str, candidate: str) -> int:
        """Marginal compressed size of the candidate after its surroundings."""
        around = around.encode(errors="replace")
        return len(self.compress(around + candidate.encode())) - len(self.compress(around))

    def scan(self, text: str) -> list[tuple[int, int, str]]:
        spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
        known, at, covered = sorted(spans), 0, 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while at < len(known) and known[at][0] < end:  # spans and candidates are passed in order
                covered = max(covered, known[at][1])
                at += 1
            if start < covered:
                continue
            before, after = text[max(0, start - self.context):start], text[end:end + self.context]
            if (SENSITIVE.search(before) or SENSITIVE.search(after)) and not reads_as_name(m[0]):
                if self.added_bytes(before + after, m[0]) >= self.novelty * len(m[0]):
                    spans.append((start, end, 3))
        return [(start, end, KINDS[kind]) for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2]))]


SPANS = "array<struct<start: int, end: int, kind: string>>"


def secret_spans(text: Column, **settings) -> Column:
    """Secrets of each text, ordered by start and kind; empty for null and empty texts.

    The time grows in proportion to the length of a text, which isn't bounded.

    ``settings`` are those of :class:`SecretScanner`.
    """

    @F.arrow_udf(SPANS)
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = SecretScanner(**settings).scan
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for column in columns:
            found = [scan(text) for text in chain.from_iterable(texts_of(column))]
            yield pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found], kind)

    return run(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, their digest, and all spans."""
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("s", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("s")).alias("spans"),
    )


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with each secret replaced by ``mark``; overlapping spans become one mark.

    Every document stays; null texts stay null.  ``n_chars`` follows the new text.
    """

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = SecretScanner().scan
        for column in columns:
            yield pa.array([None if text is None else _cut(text, scan(text), mark) for text in column.to_pylist()], pa.string())

    clean = documents.withColumn("text", run(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else clean


def _cut(text: str, spans: list, mark: str) -> str:
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])
