"""Recurring lines: variable fields, first occurrences, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from parley.llm import line_templates
from tests.llm.conftest import ODD_ROWS


def test_templates_with_variable_fields_are_dropped(spark):
    notice = "Page {} of the daily report was printed for {} by the old office machine"
    own = ["alpha beta gamma delta", "one two three four five", "red green blue black white", "all of this is new text"]
    names = ["Ann", "Bo", "Cy", "Di"]
    docs = [(i + 1, f"{own[i]}\n{notice.format(i * 7, names[i])}\nHi\nshort {i}") for i in range(4)]
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[1]["text"] == docs[0][1] and got[1]["lines_dropped"] == 0
    for i in (1, 2, 3):
        assert got[i + 1]["text"] == f"{own[i]}\nHi\nshort {i}"


def test_equal_leading_words_do_not_make_a_template(spark):
    lines = [f"It was the {' '.join(f'{c}{k}'.replace(str(k), 'xyz'[k % 3]) for k in range(9))}" for c in "abcdef"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(docs).agg(F.sum("lines_dropped")).first()[0] == 0


def test_short_lines_with_other_endings_stay(spark):
    ends = ["know", "care", "mind", "sleep"]
    lines = ["I do not {0}", "You may not {0} {0}", "He has been {0} {0} today", "She will be {0} {0} at home"]
    docs = [(i, "\n".join(lines).format(end)) for i, end in enumerate(ends)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert got.agg(F.sum("lines_dropped")).first()[0] == 0
    same = spark.createDataFrame([(i, f"I do not know\nWe all met here on {end} morning") for i, end in enumerate(ends)], "doc_id long, text string")
    assert sorted(r["lines_dropped"] for r in line_templates.drop_recurring_lines(same).collect()) == [0, 2, 2, 2]


def test_an_unlike_line_first_hides_no_template(spark):
    """Made-up notices with a variable name; lines of as many words and the same beginning stand in earlier documents."""
    notices = ["This page was written by {} for the members of our old town club", "This page was last seen in {} when nobody had any reason to look"]
    unlike = ["This page was blank apart from some small drawings of birds and green trees", "This page was torn and nobody could tell what had once been on it"]
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    docs = [(i, f"{x}\nown words of text {'abc'[i]}") for i, x in enumerate(unlike)]
    docs += [(10 + i, "\n".join([f"some {name} wrote here", *(x.format(name) for x in notices)])) for i, name in enumerate(names)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [got[i] for i in (0, 1, 10)] == [docs[i][1] for i in (0, 1, 2)]
    assert [got[11 + i] for i in range(4)] == [f"some {name} wrote here" for name in names[1:]]


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    got = line_templates.drop_recurring_lines(odd_docs).select("doc_id", "text").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")
    assert sorted(map(tuple, got), key=key) == sorted([r[:2] for r in ODD_ROWS], key=key)
    assert line_templates.drop_boilerplate(no_docs).columns == no_docs.columns
    assert line_templates.drop_boilerplate(no_docs).count() == 0


def test_copies_keep_their_first(spark):
    text = "\n".join(f"line of words number {'abcdefgh'[i]} ends here {'qrstuvwx'[i]}" for i in range(8))
    docs = spark.createDataFrame([(i, text, len(text), i) for i in (5, 3, 9, 4)], "doc_id long, text string, n_chars int, line int")
    assert [(r["doc_id"], r["text"], r["line"]) for r in line_templates.drop_boilerplate(docs).collect()] == [(3, text, 3)]
