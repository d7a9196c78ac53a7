"""Small made-up documents with copies, odd characters, nulls and repeated rows."""

import random

SCHEMA = "doc_id long, text string, lang string, kept string"


def documents(seed: int, n: int = 60) -> list[tuple]:
    """Rows of ``doc_id, text, lang, kept``; the last column only clashes with names in results."""
    rng = random.Random(seed)
    words = ["the", "Of", "ähre", "日本", "x", "token", "a1b2", "it's", "end.", "|", "ende,", "una", "más"]
    texts: list[str | None] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.2:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.6 and (base := rng.choice(texts)):
            at = rng.randrange(len(base))
            texts.append(base[:at] + rng.choice(words) + base[at + rng.randrange(4) :])
        else:
            joins = [" ", " ", " ", "\n", "  ", "\t", "\xa0", " \n "]
            length = rng.choice([0, 1, 3, 12, 80, 200])
            texts.append("".join(rng.choice(words) + rng.choice(joins) for _ in range(length)))
    rows = [(i, text, rng.choice(["en", "fr"]), "other") for i, text in enumerate(texts)]
    rows += [(n, None, "en", None), (n + 1, "", None, None), (None, "no id " * 30, "en", None)]
    rng.shuffle(rows)
    return rows
