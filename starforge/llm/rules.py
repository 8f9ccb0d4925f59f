"""Readable quality rules, learned from labelled documents and applied as Spark expressions.

A document is described by a few counts. Rules that reject documents are learned by sequential covering:
a rule grows by the condition that best separates poor documents from good ones among those it still
covers, and is then pruned to the length that did best on labels kept aside. Documents it covers are set
aside and the next rule is learned, until no rule is precise enough. The outcome is an ordered list of
conjunctions such as `symbols_per_word >= 0.31 and n_words >= 12`, which one can read, edit and store.

Learning counts labels per value range in Spark. A step sends one row per statistic, range and label to
the driver, however many documents there are. Everything uses built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.texts import BLANKS, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")

#: Statistics that conditions may use, from the counts.
STATISTICS = {
    "n_words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, even where `use` reads it inside a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur at least twice."""
    windows = lambda h: F.when(
        F.size(h) > WINDOW, F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    return _bound(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: _bound(
            windows(h), lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(_covered(k))
        ),
    ).cast("long")


def _covered(hashes: Column) -> Column:
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
    twice = _bound(ordered, lambda s: F.filter(s, lambda e, j: same(s, e, j - 1) | same(s, e, j + 1)))
    starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
    nothing = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("before"))
    add = lambda a, i: F.struct((a["total"] + F.least(F.lit(WINDOW), i - a["before"])).alias("total"), i.alias("before"))
    return F.aggregate(starts, nothing, add, lambda a: a["total"])


def count_text(text: Column) -> list[Column]:
    """The COUNTS of a text, all zero for null, as one column each."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = words_of(text)
    found = (
        F.size(words),
        F.char_length(F.array_join(words, "")),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        _bound(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        _repeated_words(words),
        F.regexp_count(text, F.lit("[A-Z]")),
        F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit(""))),
    )
    return [c.cast("long").alias(name) for c, name in zip(found, COUNTS)]


def base_failed() -> Column:
    """Fewer than 20 words, or over 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    at_least: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.value:.6g}"

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.value if self.at_least else value < self.value


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out &= condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a document, or null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def learn_rules(
    examples: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.9, support: int = 10, ranges: int = 40
) -> list[Rule]:
    """Rules that reject poor documents, from `examples` (COUNTS and label: 1 good, 0 poor).

    A rule must be right for at least `precision` of the documents it covers, and cover `support` poor
    ones. Thresholds are quantiles of each statistic, `ranges` of them. Rows with another label or none
    are left out; without poor documents there are no rules.
    """
    names = list(STATISTICS)
    known = examples.where(F.col("label").isin(0, 1))
    quantiles = [F.percentile_approx(F.expr(STATISTICS[n]), [i / ranges for i in range(1, ranges)], 10_000).alias(n) for n in names]
    row = known.where("label = 0").agg(*quantiles).first()
    if row[0] is None:
        return []
    cuts = [sorted({*row[n]}) for n in names]
    # A statistic's range is the number of its thresholds that it reaches.
    count_reached = lambda value, thresholds: F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: value >= t))
    reached = F.array(*(count_reached(F.expr(STATISTICS[n]), c) for n, c in zip(names, cuts)))
    aside = F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0
    rows = stored(known.select("label", reached.alias("reached"), aside.alias("aside")), "rule-examples")
    rules: list[Rule] = []
    while len(rules) < most_rules:
        grown = _grow(rows, len(names), most_conditions)
        best = max(grown, key=lambda g: g[1], default=None)
        if best is None:
            break
        chosen = grown[: grown.index(best) + 1]
        poor, good = best[2]
        if poor < support or poor < precision * (poor + good):
            break
        rules.append(tuple(Condition(names[f], up, cuts[f][at - 1]) for (f, at, up), _, _ in chosen))
        rows = rows.where(~_in_ranges([c for c, _, _ in chosen]))
    return rules


def _in_ranges(conditions: list[tuple[int, int, bool]]) -> Column:
    out = F.lit(True)
    for statistic, at, up in conditions:
        value = F.get("reached", F.lit(statistic))
        out &= value >= at if up else value < at
    return out


def _grow(rows: DataFrame, statistics: int, most: int) -> list[tuple[tuple[int, int, bool], float, tuple[int, int]]]:
    """Conditions in the order added; with each, the rule's share of poor rows aside and its poor and good rows."""
    grown: list = []
    while len(grown) < most:
        covered = rows.where(_in_ranges([c for c, _, _ in grown]))
        counts: dict[tuple[int, int, int, bool], int] = {}
        for r in covered.select("label", "aside", F.posexplode("reached").alias("f", "v")).groupBy("label", "aside", "f", "v").count().collect():
            counts[r.f, r.v, r.label, r.aside] = r["count"]
        best = None
        for f in range(statistics):
            values = sorted({v for g, v, _, _ in counts if g == f})
            total = lambda up, at, label, aside: sum(
                counts.get((f, v, label, aside), 0) for v in values if (v >= at) == up
            )
            for at in values[1:]:
                for up in (True, False):
                    poor, good = total(up, at, 0, False), total(up, at, 1, False)
                    gain = poor * (poor / (poor + good + 1)) ** 4 if poor else 0
                    if best is None or gain > best[0]:
                        kept_poor, kept_good = total(up, at, 0, True), total(up, at, 1, True)
                        share = (kept_poor + 1) / (kept_poor + kept_good + 2)
                        best = (gain, (f, at, up), share, (poor + kept_poor, good + kept_good))
        if best is None or not best[0] or (grown and best[2] == grown[-1][1] and best[3] == grown[-1][2]):
            return grown
        grown.append(best[1:])
        if not best[3][1]:
            return grown
    return grown


def _learned(counted: DataFrame, labels: DataFrame, doc_id: str) -> list[Rule]:
    return learn_rules(counted.where(~base_failed()).join(labels.select(doc_id, "label"), doc_id))


def judge_documents(df: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, the COUNTS, base_failed, kept, rejected_by) of every row of `df`.

    `labels` has `doc_id` and `label` (1 good, 0 poor). A document is kept unless it fails the base limits
    or a learned rule covers it, which rejected_by then holds in words. A null text has no words and fails.
    """
    counted = stored(df.select(doc_id, *count_text(F.col(text))), "text-counts")
    reason = verdict(_learned(counted, labels, doc_id))
    return counted.select(
        doc_id, *COUNTS, base_failed().alias("base_failed"), (~base_failed() & reason.isNull()).alias("kept"), reason.alias("rejected_by")
    )


def keep_good_documents(df: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `df` that `judge_documents` keeps. Texts are counted again rather than shuffled."""
    counted = stored(df.select(doc_id, *count_text(F.col(text))), "text-counts")
    rules = _learned(counted, labels, doc_id)
    own = df.select(F.struct(*df.columns).alias("_row"), *count_text(F.col(text)))
    return own.where(~base_failed() & verdict(rules).isNull()).select("_row.*")
