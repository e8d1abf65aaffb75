"""A small collection made up for the tests: random words, copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, row string, n string"
ITEMS = "item_id long, text string"


def words(text: str | None, pattern: str = "[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def documents() -> list[tuple]:
    """Ids, texts and two columns whose names the operators also use inside."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéöst") for _ in range(r.randint(1, 7))) for _ in range(900)]

    def text(n: int) -> str:
        return "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", ". ", "\n", "  "]) for _ in range(n))

    passage, texts = text(60), [text(r.randint(1, 250)) for _ in range(40)]
    for base in texts[:12]:
        changed = base.split(" ")
        for _ in range(r.randint(1, 4)):
            changed[r.randrange(len(changed))] = r.choice(vocabulary)
        texts += [base, " ".join(changed), base[:len(base) // 2] + " " + passage + " " + text(40)]
    texts += [None, None, "", " \n\t ", "One.", "one.", "ÉTÉ été", "x" * 3000, text(6000), passage * 3]
    rows = [(i, t, f"row {i}", None) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[20], (None, texts[5], None, "n"), (7, text(30), "same id", "n")]


def items() -> list[tuple]:
    texts = [t for _, t, *_ in documents() if t]
    cut = [(i, " ".join(words(t)[5:45]).upper()) for i, t in enumerate(texts[:6])]
    return cut + [(90, "One"), (91, None), (92, " .. "), (93, "never seen anywhere"), cut[0]]
