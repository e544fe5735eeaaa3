"""Token ids against the vocabulary's own tokenizer."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from parkledger.llm.packing import VOCABULARY_FILES
from parkledger.llm.tokens import Encoder

TEXTS = {
    "plain": "Two words,  three   spaces\n\n and a line",
    "end mark": "a <|endoftext|> b<|endoftext|><|endoftext|>\n c <|endoftext",
    "spaces": "a" + " " * 2_000_000 + "b\n" + "\n" * 60_000,
    "mixed": "é漢字\t\t x 's 12345 \u2003 wide",
    "empty": "",
}


@pytest.mark.parametrize("name", TEXTS)
def test_ids_equal_the_tokenizer(name):
    ranks, tokenizer = (Path(os.environ["TOKENIZER_DIR"], file) for file in VOCABULARY_FILES)
    ids = np.frombuffer(Encoder(ranks.read_bytes(), tokenizer.read_text()).encode(TEXTS[name]), "<u4")
    assert ids.tolist() == Tokenizer.from_file(str(tokenizer)).encode(TEXTS[name], add_special_tokens=False).ids
