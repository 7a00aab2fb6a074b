"""Quality rules for documents, run as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules decides
only how much work a rejection takes.  Each rule's cost and the share of
documents it rejects are measured on a bounded sample; rules then run in
descending order of rejections per second, and a document leaves the cascade
at its first rejection.
"""

from __future__ import annotations

import re
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import slices, texts, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents on which costs and rejection rates are measured.  The sample sets the
# order of the rules, never a verdict.
SAMPLE_ROWS = 1000

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BULLETS = ("- ", "* ", "• ", "‣ ", "◦ ")
MIN_WORDS = 50
# Words among which distinct ones are counted: their share falls with the length of any text.
VOCABULARY_WORDS = 10_000


@dataclass
class Page:
    """A text with the measures that rules ask for, each computed when first needed."""

    text: str
    words: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.words = self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a 3-word window that occurs more than once."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        total, covered = 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                total += i + 3 - max(i, covered)
                covered = i + 3
        return total

    @cached_property
    def distinct_words(self) -> int:
        """Distinct words of each window of ``VOCABULARY_WORDS`` words, summed."""
        return sum(len(set(self.words[at:at + VOCABULARY_WORDS]))
                   for at in range(0, len(self.words), VOCABULARY_WORDS))

    @cached_property
    def failed_base(self) -> bool:
        return len(self.words) < MIN_WORDS or 2 * self.repeated_words > len(self.words)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Page], bool]


RULES = (
    Rule("word length", lambda p: not 2.5 <= p.word_chars / len(p.words) <= 14),
    Rule("symbols", lambda p: 5 * p.symbols > len(p.words)),
    Rule("exclamations", lambda p: 4 * p.text.count("!") > len(p.words)),
    Rule("capitals", lambda p: 2 * len(re.findall("[A-ZÀ-ÖØ-Þ]", p.text))
         > len(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", p.text))),
    Rule("letters", lambda p: 2 * sum(map(bytes.isdigit, p.words)) > len(p.words)),
    Rule("duplicate lines", lambda p: 2 * p.duplicate_lines > len(p.lines)),
    Rule("bullets", lambda p: 10 * sum(x.lstrip().startswith(BULLETS) for x in p.lines)
         > 9 * len(p.lines)),
    Rule("cut lines", lambda p: 2 * sum(x.rstrip().endswith(("...", "…")) for x in p.lines)
         > len(p.lines)),
    Rule("vocabulary", lambda p: 20 * p.distinct_words < len(p.words)),
)


def measure_rules(docs: DataFrame, text: str, rules: tuple[Rule, ...],
                  sample_rows: int) -> dict[str, tuple[float, float]]:
    """Seconds and share of rejections per document of each rule, on a sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [[], [], [], []]
            pages = texts(batch, text)
            for i, rule in enumerate(rules):
                fresh = [p for p in map(Page, pages) if p.words]
                start = time.perf_counter()
                rejected = sum(rule.rejects(p) for p in fresh)
                for column, value in zip(rows, (i, time.perf_counter() - start, rejected, len(fresh))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(rows, (pa.int32(), pa.float64(), pa.int64(), pa.int64()))],
                ["rule", "seconds", "rejected", "rows"])

    measured = (docs.select(text).limit(sample_rows)
                .mapInArrow(run, "rule int, seconds double, rejected long, rows long")
                .groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("seconds", "rejected", "rows")]))
    return {rules[r.rule].name: (r.seconds / max(r.rows, 1), r.rejected / max(r.rows, 1))
            for r in measured.collect()}


def cascade_order(rules: tuple[Rule, ...],
                  measured: dict[str, tuple[float, float]]) -> tuple[Rule, ...]:
    """Rules by rejections per second, most first; unmeasured rules come last."""
    def gain(rule: Rule) -> float:
        seconds, share = measured.get(rule.name, (1.0, 0.0))
        return share / max(seconds, 1e-9)
    return tuple(sorted(rules, key=gain, reverse=True))


def judge_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                    sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with measures and a verdict for each row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or more than half of
    them in repeated 3-word windows), ``kept`` and ``rejected_by`` (the rule
    that ended the cascade; null for kept rows and for those that failed the
    base).  Null and empty texts fail the base.
    """
    order = cascade_order(rules, measure_rules(docs, text, rules, sample_rows))

    def judge(batch: pa.RecordBatch) -> list:
        rows = []
        for page in map(Page, texts(batch, text)):
            by = None if page.failed_base else next((r.name for r in order if r.rejects(page)), None)
            rows.append((len(page.words), page.word_chars, page.symbols, page.duplicate_lines,
                         page.repeated_words, page.failed_base, not page.failed_base and by is None, by))
        return list(zip(*rows))

    return with_results(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string", judge)
