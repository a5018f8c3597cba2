"""Line-first cleaning and text counts, on small made-up documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedline.llm import quality_rules

PROSE = "The old bridge was closed for repairs, so we took the ferry to the island."
WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    passages = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(passages)
    covered = {i + n for i, passage in enumerate(passages) if times[passage] > 1 for n in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_ones(spark):
    pick = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a a a", "a b c a b c", "x\n x\nx\r\nx", "Ünï 漢字 👍\n\n👍 #1", "\x0bz z z\x0c|<>"]
    texts += ["".join(pick.choice(["a", "b", "c", " ", " ", "\n", "&"]) for _ in range(pick.randrange(200))) for _ in range(200)]
    texts.append(" ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(50_000)))
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "id int, text string, n_words int")
    found = quality_rules.count_words(rows).orderBy("id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(row[name] for name in names) for row in found] == list(map(plain_counts, texts))


def test_lines_fail_by_rule(spark):
    lines = {
        PROSE: None,
        "Yes, we did.": None,
        "\"Is it far?\"": None,
        "The last line of a long paragraph can do without a full stop": None,
        "Home | News | Weather | About": "navigation",
        "Shop > Shoes > Boots": "navigation",
        "Contact": "navigation",
        "By going on you accept cookies and agree to all of our rules.": "boilerplate",
        "ALL RIGHTS BELONG TO THE OWNERS OF THIS FINE SITE.": "boilerplate",
        "The### old&&& bridge*** was%%% closed$$$ for### repairs*** today.": "punctuation",
    }
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, line string")
    found = rows.select("id", quality_rules.line_fault(F.col("line")).alias("fault")).orderBy("id").collect()
    assert [row["fault"] for row in found] == list(lines.values())


def test_documents_lose_bad_lines_or_are_rejected(spark):
    other = PROSE.replace("ferry", "boat")
    texts = [None, " \n", f"Home | News | About\n{PROSE}\n\n{other}\nContact", f"{PROSE}\n" * 5, f"Menu\n{PROSE[:40]}\nHome | News | Weather | Sports | About us | Contact"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, lost string")
    found = quality_rules.clean_documents(rows).orderBy("id").collect()
    assert [(r["clean_text"], r["accepted"]) for r in found] == [
        ("", True), ("", True), (f"{PROSE}\n{other}", True), (PROSE, False), (PROSE[:40], False),
    ]
    assert found[3]["lost"] == 0.8 and quality_rules.clean_documents(rows.limit(0)).count() == 0
    assert [column for column, _ in quality_rules.clean_documents(rows).dtypes] == ["id", "text", "clean_text", "lost", "accepted"]
