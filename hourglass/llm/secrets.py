"""Finding credentials in text.

Three kinds have a fixed form: assignments to a secret's name, cloud access
key ids and long hexadecimal strings.  Everything else is found by its
randomness: a window slides over each candidate string, its character counts
are updated by one step per position, and the string is reported where the
window's Shannon entropy exceeds the limit for the characters it is made of.
Strings on the allow-list (identifiers, paths, words, placeholders) are not.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hourglass.llm.batches import texts, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Character classes from narrow to wide, with the entropy (bits per character) that
# 99 of 100 windows of 20 random characters of the class exceed.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-f-]+|[0-9A-F-]+"), 2.85),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.35),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.65),
)
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"       # UUID
    r"|[A-Za-z=_+/-]+"                                          # words, paths and rulers: no digit
    r"|([A-Za-z]+|[0-9]+)([_/+=-]+([A-Za-z]+|[0-9]+))*[_/+=-]*" # names and dates joined by separators
    r"|.*(EXAMPLE|example|XXXX|xxxx|0123456789|1234567890).*")  # placeholders

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def peak_entropy(s: str) -> float:
    """Highest Shannon entropy, in bits per character, of any ``WINDOW`` characters of ``s``.

    The sum of n*log2(n) over the counts changes by two terms per step.  A
    string shorter than the window is one window.
    """
    size = min(WINDOW, len(s))
    if not size:
        return 0.0
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, c in enumerate(s):
        if i >= size:
            old = s[i - size]
            n = counts[old]
            total += _TERM[n - 1] - _TERM[n]
            counts[old] = n - 1
        n = counts.get(c, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[c] = n + 1
        if i >= size - 1:
            least = min(least, total)
    return math.log2(size) - least / size


def looks_random(s: str) -> bool:
    if ALLOWED.fullmatch(s):
        return False
    limit = next(limit for kind, limit in CLASSES if kind.fullmatch(s))
    return limit < math.inf and peak_entropy(s) > limit


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret in ``text``, in order.

    Strings that a fixed form already covers are not reported again for their
    entropy.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    known, base = 0, len(found)
    reach = 0  # end of what the fixed forms before the candidate cover
    for m in CANDIDATE.finditer(text):
        while known < base and found[known][0] < m.end():
            reach = max(reach, found[known][2])
            known += 1
        if reach <= m.start() and looks_random(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets of each row's whole text.

    Adds ``n_assign``, ``n_access``, ``n_hex`` (spans of the fixed forms),
    ``base_sha256`` (digest of those spans) and ``spans``: all spans as
    ``kind:start:end`` in code points, end exclusive, comma-joined in order.
    A null or empty text has none.
    """

    def scan(batch: pa.RecordBatch) -> list:
        rows = []
        for found in map(find_secrets, texts(batch, text)):
            base = [s for s in found if s[1] < 3]
            rows.append((*(sum(s[1] == k for s in base) for k in range(3)),
                         hashlib.sha256(joined(base).encode()).hexdigest(), joined(found)))
        return list(zip(*rows))

    return with_results(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", scan)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; nulls stay null.

    Overlapping spans are replaced together.
    """

    def masked(value: str | None) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for start, _, end in find_secrets(value):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    columns = docs.columns
    name = next(c for c in columns if c.lower() == text.lower())
    return with_results(docs, f"`{name}` string",
                        lambda batch: [[masked(v) for v in batch.column(name).to_pylist()]]).select(*columns)
