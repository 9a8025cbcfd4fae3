"""Repeated lines: what counts as a repeat, and which columns survive. All texts are made up for the tests."""

from tabml.llm import line_chunks

FIRST = "def first(x):\n    if x:\n        return 1\n    }\n}\n"
SECOND = "int second() {\n    while (y) {\n        y--;\n    }\n}\n"


def test_code_keeps_its_braces_and_columns_their_names(spark):
    shared = "A line that both documents have.\nAnd the one that follows it."
    texts = [FIRST, SECOND, f"One.\n{shared}\nTwo.", f"Three.\n{shared}\nFour.", None, ""]
    rows = [(i, t, i + 1, i + 2, i + 3, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, text_key int, _lines int, _runs int, others string")
    got = line_chunks.remove_repeated_chunks(docs, least_characters=20)
    assert got.columns == [*docs.columns, "removed_chunks"]
    want = [FIRST, SECOND, texts[2], "Three.\nFour.", None, ""]
    assert sorted(map(tuple, got.collect())) == [(i, want[i], i + 1, i + 2, i + 3, "x", int(i == 3)) for i in range(6)]


def test_texts_are_not_shuffled_by_joins(spark):
    docs = spark.createDataFrame([(1, "one line of text here\nand one more of it"), (2, "one line of text here\nand one more of it")], "doc_id long, text string")
    plan = line_chunks.remove_repeated_chunks(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
