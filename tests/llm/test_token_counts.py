"""Token counts of texts that are too much for the faster library.  The texts are made up for the test."""

import os

from forecourt.llm import token_counts


def test_very_long_white_space():
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json"), "rb") as file:
        count = token_counts.counter("json", file.read())
    assert count(" " * 1_000_000) == 1_000_000
    assert count("a b") == 2
