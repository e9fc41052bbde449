"""Documents invented for the tests: copies, near copies, shared passages and odd rows."""

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk string, matches string"


def texts(seed: int = 3) -> list[str | None]:
    """Random prose over a small vocabulary, with what makes corpora hard."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdeéghiklmnoprstuß", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, passage = prose(120), prose(60)
    near = []
    for i in range(12):  # each differs a little more from the base, so the ends are linked by a chain only
        words = (near[-1] if near else base).split()
        words[(7 * i) % len(words)] = f"edit{i}"
        near.append(" ".join(words))
    return [base, base, base.upper(), *near, f"{prose(20)} {passage} {prose(20)}", f"{passage}\n{prose(5)}", passage,
            prose(5000), prose(3), prose(1), "", None, " \t\n", "123 456 --- !!", "a", "a a", "a a a a a a",
            "word " * 90, "Übergröße bleibt ein Wort", *[prose(rng.randint(1, 80)) for _ in range(60)]]


def documents(spark, rows: list[str | None] | None = None):
    """A documents table whose further columns have names the operators use themselves."""
    rows = texts() if rows is None else rows
    data = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, None, "x", "y")
            for i, t in enumerate(rows)]
    return spark.createDataFrame(data + data[:1], SCHEMA)  # one row occurs twice
