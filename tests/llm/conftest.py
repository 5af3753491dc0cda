import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, id bigint"


def prose(seed: int, n: int) -> str:
    """Made-up words, so that texts of different seeds share next to nothing."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with nulls, blanks, copies, repeated rows, a long text and further columns."""
    base = [prose(i, 40) for i in range(12)]
    texts = {
        1: base[0],
        2: base[0].upper(),
        3: base[0].replace(" ", "  ", 1),
        4: base[1] + "\n" + base[2],
        5: base[3] + "\n\t" + base[2].title() + " \n" + base[4],
        6: base[2] + "\r\n" + base[2],
        7: None,
        8: "",
        9: " \t\n ",
        10: "été ÉTÉ\u00a0naïve 🙂 don't",
        11: prose(99, 20_000),
        12: " ".join(["la"] * 500),
    }
    rows = [(i, text, "fr" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "x", -i) for i, text in texts.items()]
    rows += [rows[3], (None, base[0], None, None, 1, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
