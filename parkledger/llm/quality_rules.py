"""Quality rules for documents, run as a short-circuit cascade.

Every rule says for each text whether it is rejected. On a sample, the first texts that a task reads, the
rules are timed and their rejections counted; they then run in the order of rejections per second, and a
text that one rule rejects is not shown to the later ones. Each task finds its own order, so no text moves
and nothing is read twice. The order changes the cost only: a text is kept exactly if no rule rejects it.

Null and empty texts have no words, so the word count rule rejects them. Repeated rows are judged
alike, each on its own. An empty table gives an empty result. Other columns pass through unread.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parkledger.llm.text_arrays import Texts, mix, slices

#: Each task looks at so many texts to order the rules.
SAMPLE_ROWS = 100

MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
MAX_SYMBOLS_PER_100_WORDS = 10
MAX_DUPLICATE_LINES_PERCENT = 30
MAX_MEAN_WORD_CHARS = 40
MIN_LETTERS_PERCENT = 50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
_LETTER = np.array([chr(i).isalpha() and i < 128 or i >= 0xC0 for i in range(256)])


class Measures:
    """Numbers about some texts, each worked out when first asked for and kept for the texts that stay."""

    def __init__(self, texts: Texts, known: dict[str, np.ndarray] | None = None):
        self.texts, self.known = texts, known or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = MEASURES[name](self.texts)
        return self.known[name]

    def keep(self, stay: np.ndarray) -> Measures:
        """The same for the texts flagged in ``stay``."""
        if stay.all():
            return self
        return Measures(self.texts.take(np.flatnonzero(stay)), {k: v[stay] for k, v in self.known.items()})


def _n_lines(texts: Texts) -> np.ndarray:
    return texts.count(texts.data == 10) + 1


def _n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    out = np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        lines = [line for line in texts.bytes_of(i).split(b"\n") if line.strip()]
        out[i] = len(lines) - len(set(lines))
    return out


def _n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside a run of five words that their text holds twice or more."""
    runs, first = texts.shingles(texts.word_hashes(lower=False), 5)
    owner = np.searchsorted(texts.word_offsets, first, "right").astype(np.uint64)
    _, which, counts = np.unique(runs ^ mix(owner), return_inverse=True, return_counts=True)
    again = first[counts[which] > 1]
    covered = np.zeros(len(texts.word_starts), bool)
    for k in range(5):
        covered[again + k] = True
    sums = np.concatenate([[0], np.cumsum(covered)])
    return np.diff(sums[texts.word_offsets])


def _spaced_chars(texts: Texts) -> np.ndarray:
    """Characters of words, without those of scripts that put no spaces between words: Chinese and Japanese, Thai,
    Lao, Tibetan, Burmese and Khmer. They are told by the first two bytes of their UTF-8 form."""
    a, counted = texts.data, _CODE_POINT[texts.data] & ~texts.spaces
    if (a >= 0xE0).any():
        b = np.append(a[1:], np.uint8(0))
        unspaced = (a >= 0xE3) & (a <= 0xE9) | (a == 0xE2) & (b >= 0xBA) | (a == 0xE0) & (b >= 0xB8)
        unspaced |= (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F))
        unspaced |= (a == 0xEF) & (b >= 0xBC) & (b <= 0xBE) | (a == 0xF0) & (b >= 0xA0) & (b <= 0xB3)
        counted &= ~unspaced
    return texts.count(counted)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: np.diff(t.word_offsets),
    "word_chars": lambda t: t.count(_CODE_POINT[t.data] & ~t.spaces),
    "spaced_chars": _spaced_chars,
    "n_symbols": lambda t: t.count(_SYMBOL[t.data]),
    "n_letters": lambda t: t.count(_LETTER[t.data]),
    "n_lines": _n_lines,
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
}

#: Rule name to test; a rule flags the texts that it rejects.
RULES: dict[str, Callable[[Measures], np.ndarray]] = {
    "few_words": lambda m: m["n_words"] < MIN_WORDS,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > MAX_SYMBOLS_PER_100_WORDS * m["n_words"],
    "duplicate_lines": lambda m: 100 * m["n_dup_lines"] > MAX_DUPLICATE_LINES_PERCENT * m["n_lines"],
    "long_words": lambda m: m["spaced_chars"] > MAX_MEAN_WORD_CHARS * m["n_words"],
    "few_letters": lambda m: 100 * m["n_letters"] < MIN_LETTERS_PERCENT * m["word_chars"],
}

#: Measures that a report shows for every text, rejected or not.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade(measures: Measures, order: Sequence[str]) -> np.ndarray:
    """Flags the texts that no rule rejects; each rule sees only what the ones before it let through."""
    kept = np.zeros(len(measures.texts), bool)
    alive = np.arange(len(kept))
    for name in order:
        stay = ~RULES[name](measures)
        alive, measures = alive[stay], measures.keep(stay)
    kept[alive] = True
    return kept


def rule_order(texts: Texts, rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejections per second on the first of some ``texts``."""
    sample, worth = texts.take(np.arange(min(rows, len(texts)))), {}
    for name, rule in RULES.items():
        began = time.perf_counter()
        rejected = rule(Measures(Texts(sample.data, sample.offsets))).sum()
        worth[name] = (rejected + 0.5) / max(time.perf_counter() - began, 1e-9)
    return sorted(RULES, key=worth.get, reverse=True)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (any columns, ``text`` among them) that pass every rule."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None
        for batch in batches:
            for begin, end, texts in slices(batch.column(at)):
                order = order or rule_order(texts)
                kept = cascade(Measures(texts), order)
                yield batch.slice(begin, end - begin).filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the reported measures, ``base_failed`` (too few words, or too many
    repeated ones) and ``kept`` (no rule rejects the text)."""
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None
        for batch in batches:
            for begin, end, texts in slices(batch.column(1)):
                order = order or rule_order(texts)
                measures = Measures(texts)
                out = {"doc_id": batch.column(0).slice(begin, end - begin)}
                out |= {name: pa.array(measures[name].astype(np.int64)) for name in REPORTED}
                failed = RULES["few_words"](measures) | RULES["repeated_words"](measures)
                out |= {"base_failed": pa.array(failed), "kept": pa.array(cascade(measures, order))}
                yield pa.RecordBatch.from_pydict(out)

    columns = ", ".join(f"{name} long" for name in REPORTED)
    return rows.mapInArrow(run, f"doc_id {kind}, {columns}, base_failed boolean, kept boolean")
