"""Small invented documents with odd rows: nulls, empty and long texts, copies."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, kept_text string"


def sample_texts(seed: int = 5) -> dict[int, str | None]:
    """Made-up texts by id; some share lines, passages or nearly all words."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("aeioubdglmnprst") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n)).capitalize() + "."
    shared = [line(12) for _ in range(4)]
    texts: dict[int, str | None] = {}
    for i in range(40):
        texts[i] = "\n".join([line(pick.randint(3, 30)) for _ in range(pick.randint(1, 6))] + pick.sample(shared, pick.randint(0, 2)))
    for i in range(40, 80):  # near copies of the first texts
        own = texts[i % 7].split(" ")
        for _ in range(pick.randint(0, 3)):
            own[pick.randrange(len(own))] = pick.choice(words)
        texts[i] = " ".join(own)
    texts |= {80: None, 81: "", 82: " \t\n ", 83: "a b", 84: "A  b", 85: texts[0], 86: "é" * 9 + "\n" + "é" * 10, 87: "É\né" + "é" * 9, 88: "x" * 5000, 89: "x" * 70}
    texts[90] = "  " + shared[0].upper() + "\t\n" + shared[1]
    texts[91] = " ".join(pick.choice(words) for _ in range(20_000))
    return texts


def documents(spark, texts: dict[int, str | None] | None = None):
    rows = sample_texts() if texts is None else texts
    return spark.createDataFrame([(i, t, "xx", "clash") for i, t in rows.items()], SCHEMA)
