"""Line-first quality rules.

Every line of a document is judged on its own: does it read as a sentence,
is it a navigation bar, is it boilerplate, is it noise?  Failing lines are
removed, and a document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import read_table

#: A document must keep at least this share of its non-blank text.
MIN_KEPT_SHARE = 0.5
#: A document must have this many words.
MIN_WORDS = 50
#: Percentage of words that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50

SYMBOLS = re.compile(r"[#*$%&|<>]")
SENTENCE_END = re.compile(r"[.!?…。！？।؟:;]")
SEPARATORS = re.compile(r"\s[|»›>•·/]\s")
SHOUT = re.compile(r"!{2,}|\?{2,}")
#: Characters of a line that one boilerplate phrase accounts for.  Short notices fail
#: by one phrase; a long paragraph that mentions a policy stays, one made of notices goes.
BOILERPLATE_SPAN = 400
#: Phrases of legal notices, consent banners and page furniture.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|we use cookies|"
    r"accept (?:all )?cookies|enable javascript|subscribe to our newsletter|click here|skip to content|"
    r"licensed under|released under the|lorem ipsum",
    re.IGNORECASE)

ASSESSMENT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_failed_lines long, kept_share double, clean_text string, "
              "base_failed boolean, kept boolean")


def line_fault(line: str) -> str | None:
    """The first rule that a non-blank line breaks, or None."""
    words = len(line.split())
    if len(SEPARATORS.findall(line)) >= max(2, words / 8):
        return "navigation"
    if len(SYMBOLS.findall(line)) > 0.05 * len(line):
        return "symbols"
    if len(SHOUT.findall(line)) > max(1, words / 5):
        return "shouting"
    if len(BOILERPLATE.findall(line)) * BOILERPLATE_SPAN > len(line):
        return "boilerplate"
    if words > 2 and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, free = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, free)
            free = i + 3
    return covered


def assess_text(text: str | None) -> tuple:
    """Counts, cleaned text and verdict of one document; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # ASCII white space only
    seen: set[str] = set()
    good, duplicates, lines, failed, total, kept_chars = [], 0, 0, 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(" \t\n\r\x0b\x0c"):
            good.append(line)
            continue
        lines += 1
        total += len(line)
        repeated = line in seen
        duplicates += repeated
        seen.add(line)
        if repeated or line_fault(line):
            failed += 1
        else:
            good.append(line)
            kept_chars += len(line)
    share = kept_chars / total if total else 0.0
    repeat_words = _repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeat_words > MAX_REPEATED_PERCENT * len(words)
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")), len(SYMBOLS.findall(text)), duplicates,
            repeat_words, lines, failed, share, "\n".join(good) if failed else text, base_failed,
            not base_failed and share >= MIN_KEPT_SHARE)


def assess_documents(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column with each document's counts, cleaned text and verdict.

    Null and empty texts have no words and are not kept.  A column that
    already has the name ``into`` is replaced; all others pass through.
    """
    names = [field.split()[0] for field in ASSESSMENT.split(", ")]

    def assess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess_text(x) for x in texts], columns=names)

    # Not deterministic for the optimiser, so that it runs once per document.
    return docs.withColumn(into, F.pandas_udf(assess, ASSESSMENT).asNondeterministic()(F.col(text)))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents that pass, with failing lines removed from their text."""
    assessed = assess_documents(docs, text, "_quality").where("_quality.kept")
    return assessed.withColumn(text, F.col("_quality.clean_text")).drop("_quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every document."""
    docs = assess_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *(f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_failed_lines", "kept_share")))
