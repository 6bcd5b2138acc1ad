"""A small test corpus of edge-case documents. All texts are synthetic."""

import random
import re
import string

# The trailing columns deliberately collide with column names the operators use internally.
SCHEMA = "doc_id long, text string, lang string, source string, key string, row int, size string, kept int, n_rows int"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, letters: str = "abcdefghé") -> str:
    """Generate random text that is unlikely to contain repeated word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "xx",
) -> tuple:
    return doc_id, text, lang, source, "clash", 1, "clash", 0, 7


PASSAGE = random_text(1, 60)
# Exceeds both the text chunk size and the character segment size.
LONG_TEXT = f"{random_text(2, 200_000)}\n{PASSAGE}"

EDGE_CASE_ROWS = [
    make_document(-5, f"{random_text(3, 30)} {PASSAGE}\n{random_text(4, 30)}"),
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\v\f"),
    make_document(4, "one", source=None, lang=None),
    make_document(5, "ONE"),
    make_document(6, "Ünï cöde 😀 ÉCOLE école\x00nul \x1c"),
    make_document(7, "la " * 90),
    make_document(
        8,
        "a line | with #symbols\n\n \n \na line | with #symbols\r\na line | with #symbols\n"
        + random_text(5, 80),
    ),
    make_document(9, PASSAGE.replace(" ", "\t\n", 7), source="books"),
    make_document(10, PASSAGE.upper().replace("É", "é"), source="books"),
    make_document(11, apply_random_edits(PASSAGE, 1, seed=0), source=None),
    make_document(
        12,
        f"{random_text(6, 40)}\n{random_text(7, 160)}\n{random_text(6, 40)}",
        source="books",
    ),
    *[make_document(13, random_text(8, 70))] * 3,
    *[make_document(14, "too short")] * 2,
    make_document(15, random_text(9, 55)),
    make_document(15, random_text(10, 56), source="books"),
    make_document(None, random_text(9, 55)),
    make_document(None, random_text(11, 65)),
    make_document(None, None, source=None, lang=None),
    make_document(2**62, LONG_TEXT, source="long"),
]
