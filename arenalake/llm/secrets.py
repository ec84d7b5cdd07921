"""Find credentials in texts: fixed patterns, and values that would take long to guess.

The guess cost of a value is that of its cheapest split into words, dates,
repeats, keyboard walks and characters to try out, in bits. Each character to try
out is one of all kinds that the value mixes, upper and lower case apart, unless
letters read like a word. So eight random characters count as hard to guess, and
a word of eight letters doesn't. A value that follows
a word such as ``password`` and costs at least ``MIN_BITS`` is reported even
where the fixed patterns miss it or stop inside it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from arenalake.llm.textbytes import slices

MIN_BITS = 39.5
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")
#: Words before a credential, and a value of any characters but spaces and quotes.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credential)s?["']?\x20*[:=]\x20*["']?([^\x20\x09-\x0D"']{8,})""", re.I | re.A
)
HINTS = ("pass", "pwd", "secret", "token", "key", "credential")
#: Common parts of chosen passwords, most common first.
WORDS = {w: i + 1 for i, w in enumerate(
    "password pass admin welcome login letmein secret master test user root guest hello monkey dragon sunshine princess football baseball "
    "shadow superman batman summer winter spring autumn love changeme default example demo sample token value your none null true false".split()
)}
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
PLAIN = str.maketrans("@4301$5!7", "aaeoissit")
#: Pairs of letters that are common in words.
PAIRS = frozenset(
    "th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur io co me ri ro ic ne ce li ch ll "
    "be ma om ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi "
    "ai sh ir su id os iv ia am fi ci vi pl ig tu ev ry mp fe bl ab gh ty op wo ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu qu ui tc ck ep tt ph".split()
)
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?")


def _tried(char: str) -> float:
    """Bits for one character found by trying all of its kind."""
    return log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _alphabet(value: str) -> float:
    """Bits for one character of a value with letters, found by trying all kinds that it mixes, digits among them."""
    return log2(10 + 26 * (value != value.upper()) + 26 * (value != value.lower()) + 33 * (not value.isalnum()))


def _wordlike(part: str) -> bool:
    """Whether ``part`` is letters in the case of a word, and most pairs of them are common."""
    if not part.isalpha() or part[1:] not in (part[1:].lower(), part.upper()[1:]):
        return False
    low = part.lower()
    return sum(low[i : i + 2] in PAIRS for i in range(len(low) - 1)) >= 0.55 * (len(low) - 1)


def _walk(part: str) -> bool:
    return any(part in row or part in row[::-1] for row in WALKS)


@lru_cache(maxsize=50_000)
def guess_bits(value: str) -> float:
    """Bits of the cheapest split of ``value``; each part after the first costs one more."""
    low = value.lower()
    plain = low.translate(PLAIN)
    mixed = _alphabet(value) if any(map(str.isalpha, value)) else 0.0
    best = [0.0] + [float("inf")] * len(value)
    for end in range(1, len(value) + 1):
        best[end] = best[end - 1] + max(mixed, _tried(value[end - 1]))
        for begin in range(max(0, end - 16), end - 2):
            part, bits = low[begin:end], float("inf")
            if rank := WORDS.get(part) or WORDS.get(plain[begin:end]):
                bits = log2(rank) + 1 + (part != value[begin:end]) + (part not in WORDS)
            elif DATE.fullmatch(part):
                bits = log2(130) if len(part) == 4 else log2(130 * 365)
            elif _walk(part):
                bits = log2(len(WALKS) * 26 * 2) + log2(len(part))
            else:
                for unit in range(1, len(part) // 2 + 1):
                    if part == part[:unit] * (len(part) // unit) and len(part) % unit == 0:
                        bits = sum(map(_tried, part[:unit])) + log2(len(part) // unit)
                        break
                else:
                    if len(part) > 6 and _wordlike(value[begin:end]):
                        bits = sum(map(_tried, part))
            best[end] = min(best[end], best[begin] + bits + (begin > 0))
    return best[-1]


def find(text: str, min_bits: float = MIN_BITS) -> list[tuple[int, int, int]]:
    """Spans (start, index in KINDS, end) in code points, in order."""
    spans, low = [], text.lower()
    if any(h in low for h in HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        known = {(a, b) for a, _, b in spans}
        # A long value is hard to guess by its first 256 characters already.
        spans += [(m.start(), 3, m.end()) for m in CONTEXT.finditer(text) if m.span() not in known and guess_bits(m[1][:256]) >= min_bits]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _reads_as_words(value: str) -> bool:
    """Whether a value is a word of prose or a name from code, such as ``getpass.getpass()``."""
    parts = [part for part in re.split(r"[\W_]+", value) if part]
    return all(part.lower() in HINTS or _wordlike(part) for part in parts) and max(map(len, parts), default=0) > 3


def _kept_secret(text: str, span: tuple[int, int, int]) -> bool:
    """False for a value after a word such as ``password`` that reads as words; other spans are always secrets."""
    pattern = {0: (ASSIGN, 2), 3: (CONTEXT, 1)}.get(span[1])
    if not pattern:
        return True
    match = pattern[0].match(text, span[0])
    return not _reads_as_words(match[pattern[1]])


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each run of overlapping spans replaced by ``[secret]``."""
    out, end = [], 0
    for a, _, b in spans:
        if a >= end:
            out += [text[end:a], "[secret]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in each whole ``text`` of ``docs`` (doc_id, text), one row per row.

    Counts by fixed pattern, the digest of the fixed patterns' spans, and all
    spans as ``kind:start:end``. A null or empty text has none. Each row stands
    alone, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = find(text or "")
                base = [s for s in spans if s[1] < 3]
                rows.append((*(sum(k == i for _, k, _ in base) for i in range(3)), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows and columns stay, null texts too.

    Values that read as words stay: "the secret: understanding people" is prose,
    and ``password=getpass.getpass()`` is code.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            i = batch.schema.get_field_index("text")
            texts = [t and _without(t, [s for s in find(t) if _kept_secret(t, s)]) for t in batch.column(i).to_pylist()]
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(run, docs.schema)
