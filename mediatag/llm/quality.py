"""Document quality by a decision list learned from labelled documents.

A text is reduced to a few counts. A decision list for documents to reject is
learned from labelled ones by sequential covering: a rule is grown as a
conjunction of thresholds until it covers no good document, pruned on
documents it has not seen, and the documents it covers are set aside before
the next rule is grown. The list is applied as one Spark conditional
expression, so scoring needs no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = re.compile(r"[#*$%&|<>]")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The rules are fitted on at most this many labelled documents.
MAX_LABELLED = 20_000


def _repeat_words(words: list[str]) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    marked = bytearray(len(words))
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            marked[before:before + WINDOW] = marked[at:at + WINDOW] = b"\1" * WINDOW
    return sum(marked)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a NULL text has none of anything."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), _repeat_words(words))


@pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS, dtype="int64")


def base_failed() -> Column:
    """Too short a text, or one that mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def features() -> dict[str, Column]:
    """What the thresholds are set on, from the columns of ``COUNTS``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Threshold:
    """``feature > value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def covers(self, table: pd.DataFrame) -> np.ndarray:
        column = table[self.feature].to_numpy()
        return column > self.value if self.above else column <= self.value

    def column(self) -> Column:
        feature = features()[self.feature]
        return feature > self.value if self.above else feature <= self.value


Rule = tuple[Threshold, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    inside = np.ones(len(table), bool)
    for threshold in rule:
        inside &= threshold.covers(table)
    return inside


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def _best_threshold(table: pd.DataFrame, bad: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the largest information gain over the covered rows."""
    start, best, chosen = np.log2(max(bad.mean(), 1e-9)), 0.0, None
    for name in table.columns:
        order = np.argsort(table[name].to_numpy(), kind="stable")
        values = table[name].to_numpy()[order]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        below_bad, below = np.cumsum(bad[order])[cuts], cuts + 1
        for above, hits, size in ((False, below_bad, below),
                                  (True, bad.sum() - below_bad, len(bad) - below)):
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - start)
            at = int(np.argmax(gain))
            if gain[at] > best + 1e-9:
                best = float(gain[at])
                chosen = Threshold(name, above, float((values[cuts[at]] + values[cuts[at] + 1]) / 2))
    return best, chosen


def _grow(table: pd.DataFrame, bad: np.ndarray, max_terms: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_terms and bad.any() and not bad.all():
        _, threshold = _best_threshold(table, bad)
        if threshold is None:
            break
        rule += (threshold,)
        inside = threshold.covers(table)
        table, bad = table[inside], bad[inside]
    return rule


def _prune(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> tuple[float, Rule]:
    """The shortest beginning of the rule that is most precise on unseen rows."""
    best = (0.0, rule)
    for length in range(1, len(rule) + 1):
        inside = _covered(rule[:length], table)
        precision = _precision(int(bad[inside].sum()), int((~bad[inside]).sum()))
        if precision > best[0]:
            best = (precision, rule[:length])
    return best


def learn_rules(table: pd.DataFrame, bad: np.ndarray, max_rules: int = 8, max_terms: int = 4,
                min_precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules for bad rows; a rule below ``min_precision`` ends it."""
    rules: list[Rule] = []
    unseen = np.arange(len(table)) % 3 == 2
    while len(rules) < max_rules:
        rule = _grow(table[~unseen], bad[~unseen], max_terms)
        precision, rule = _prune(rule, table[unseen], bad[unseen])
        if not rule or precision < min_precision:
            break
        rules.append(rule)
        left = ~_covered(rule, table)
        table, bad, unseen = table[left], bad[left], unseen[left]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rules from ``labels`` (``doc_id, quality``: 1 good, 0 bad) of ``docs``.

    At most ``max_labelled`` labels are used, picked by a hash of the id; this
    bound makes the broadcast and the collected table small at any input size.
    Labels that are NULL or contradict each other are left out. Documents that
    fail the base rules teach nothing further. Without labels there are no rules.
    """
    picked = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_labelled).select(F.col("doc_id").alias("labelled_id"), "quality"))
    texts = docs.select("doc_id", "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
    counted = texts.select("doc_id", "quality", counts_of("text").alias("counts")).select(
        "doc_id", "quality", "counts.*")
    # A filter on the counts would be moved below the join and count every document.
    found = counted.select("doc_id", "quality", base_failed().alias("failed"),
                           *(c.alias(n) for n, c in features().items())).toPandas()
    table = found[~found["failed"]].drop(columns="failed").sort_values(["doc_id", *features()], ignore_index=True)
    if table.empty:
        return []
    shuffled = table.sample(frac=1, random_state=0)
    return learn_rules(shuffled[list(features())], (shuffled["quality"] == 0).to_numpy())


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression, false for what they reject."""
    result = F.when(base_failed(), False)
    for rule in rules:
        condition = F.lit(True)
        for threshold in rule:
            condition = condition & threshold.column()
        result = result.when(condition, False)
    return result.otherwise(True)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the columns of ``COUNTS``, ``base_failed`` and ``kept`` for every row.

    An empty or NULL text has no words and fails; an empty table gives no rows.
    """
    counted = docs.select("doc_id", counts_of("text").alias("counts")).select("doc_id", "counts.*")
    return counted.select("*", base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    columns = [F.col(f"row.`{name}`") for name in docs.columns]
    counted = docs.select(F.struct("*").alias("row"), counts_of("text").alias("counts")).select(
        "row", "counts.*")
    return counted.where(verdict(rules)).select(*columns)
