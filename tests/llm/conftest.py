import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: odd white space, marks, special strings, long runs."""
    rnd = random.Random(7)
    letters = "abcdefghijk  \n\t.,'é́ßİ漢字9▁<|>  🙂"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    return [
        None, "", " ", "  ", "   x", "x ", "x  ", "x   y", "\n\n", "a\n\nb", " a", "a \n b", "it's we'll 's",
        "Hello<|endoftext|> world <|endoftext|>", "x<|startoftext|>y", "<s> </s> <unk>", "é ́e", "\x00\x1c a\x1fb",
        "word " * 3000, "ab" * 9000, "x1y2'll" * 3000, "漢字" * 4000, "!?" * 5000, "The same words twice. The same words twice.",
        *made,
    ]
