import random

import pytest

COLUMNS = "doc_id long, text string, source string, n_lines int, kept string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: nulls, repeats, ties, near copies and one long text."""
    draw = random.Random(5)
    words = ["the", "of", "Ähre", "river", "stone,", "quiet", "lamp.", "7", "###", "moon", "garden", "語", "écho", "salt"]
    prose = [" ".join(draw.choice(words) for _ in range(n)) for n in (3, 60, 80, 120, 200, 4000)]
    shared = "this sentence of more than fifty bytes stands in many documents"
    texts = [
        *prose,
        prose[3],
        prose[3].replace("moon", "sun", 1),
        f"{prose[1]}\n{shared}\nend",
        f"  {shared.upper()} \t\nother line of text\nother line of text",
        f"{shared}{shared}",
        "again " * 300,
        "line one is here\n\n\nline one is here",
        "",
        " \n\t",
        "a",
        None,
    ]
    rows = [(i, t, "web", 1, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (3, "another text under a used id " * 4, None, None, None), (None, prose[2], None, 1, None), (None, None, None, None, None)]
    return rows


@pytest.fixture()
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
