"""Ids of texts cut into words against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import random

from bridgeflow.llm.tokens import token_encoder, tokenizer_file
from tokenizers import Tokenizer


def test_words_have_the_ids_they_have_in_whole_texts():
    parts = [*"  \n\n\t\r\x0b\x1c\x1f\x7f\x85\xa0 　 ​.,'!1²aébtЖжз×÷漢—«😀̈\x00"]
    parts += [" the", ".\n", "'s", "'ll", "<|endoftext|>", " word", "\nLine"]
    rnd = random.Random(3)
    texts = ["", *("".join(rnd.choices(parts, k=rnd.randint(0, 16))) for _ in range(30_000)), "", ""]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    whole = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    encode = token_encoder(tokenizer_file())
    for _ in range(2):  # the second time, all words are remembered
        assert [ids.tolist() for ids in encode(texts)] == [e.ids for e in whole]
    assert encode([]) == []
