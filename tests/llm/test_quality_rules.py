"""Quality rules against plain counting, and verdicts on hand-made documents."""

from collections import Counter

from ledgerlint.llm.quality_rules import assess_documents, assess_text, clean_documents, line_fault

CLEAN = "\n".join(" ".join(f"word{i}x{j}" for j in range(9)) + "." for i in range(8))


def test_line_rules():
    assert line_fault("Home | News | Sport | Contact") == "navigation"
    assert line_fault("we### sell*** things%%%") == "symbols"
    assert line_fault("BUY!! NOW!! CHEAP!! PILLS!!") == "shouting"
    assert line_fault("All rights reserved.") == "boilerplate"
    assert line_fault("click to see the gallery") == "punctuation"
    assert line_fault("A plain sentence stays.") is None
    prose = "The council met again and heard from residents about the new bridge. " * 7
    assert line_fault(prose + "Its privacy policy was not discussed.") is None
    assert line_fault("We use cookies as our privacy policy and the terms of service explain. " * 7) == "boilerplate"


def test_repeated_words_match_counting_every_position():
    for text in ("a b c a b c", "a a a a a", "a b c d", "x a b c y a b c a b c", "", "a b"):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert assess_text(text)[4] == len(covered), text


def test_documents_lose_failing_lines_or_are_rejected(spark):
    junk = "\n".join(["Home | News | Sport | Contact | Help | About"] * 12)
    rows = [(1, CLEAN, "x"), (2, CLEAN + "\nAll rights reserved.", "x"), (3, junk, "x"), (4, None, None), (5, "", "x"),
            (6, "Too short.", "x"), (7, CLEAN * 400, "x"), (1, CLEAN, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id, r.text == CLEAN) for r in cleaned.collect()) == [(1, True), (1, True), (2, True)]
    counts = {r.doc_id: r.quality for r in assess_documents(docs).collect()}
    assert counts[4].n_words == 0 and counts[4].base_failed and not counts[4].kept
    assert counts[3].n_dup_lines == 11
    assert counts[7].n_words > 20_000 and counts[7].base_failed
    assert assess_documents(docs.limit(0)).count() == 0


def test_word_counts_use_ascii_white_space_only(spark):
    text = "a b c\x0bd\x1ce f"
    row = assess_documents(spark.createDataFrame([(text,)], "text string")).first().quality
    assert (row.n_words, row.word_chars) == (3, len(text) - 2)
