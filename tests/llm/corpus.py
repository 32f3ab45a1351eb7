"""Text generators, tokenizer helpers and reference implementations. All text is synthetic."""

import os
import random
import re
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ba be bi da de di ka ke ki la le li".split(),
    "oo": "mo mu no nu ro ru so su to tu vo vu".split(),
    "ru": "жа же жи ша ше ши ца це ци да де ди".split(),
    "el": "θα θε θι λα λε λι ψα ψε ψι ξα ξε ξι".split(),
}

# Edge cases for every text-splitting rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a  ",
    "x",
    "  leading and trailing  ",
    "It's we'll THEY'RE, e.g.'s 3.14,15",
    "tabs\tand\r\nbreaks \n mixed.\n\n\nEnd",
    "no\xa0 break\xa0\xa0 wide \u3000 thin\u2009 \u2009x \x85y \x1cz",
    "e\u0301 \u0301accent ΟΔΟΣ. İstanbul ǅ ﬁ",
    "漢字とかな、そして😀 emoji👩‍👩‍👧 \x00nul",
    "a<|endoftext|> b <|endoftext|>. <|startoftext|>,",
    "!!! ... ,,,",
    "z" * 3000,
]


def prose(seed, words=120, language="aa"):
    """Generate synthetic words, grouped into sentences and lines."""
    rng, parts = random.Random(seed), []
    for position in range(1, words + 1):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = ".\n" if position % 24 == 0 else ". " if position % 8 == 0 else " "
        parts.append((word.capitalize() if position % 8 == 1 else word) + separator)
    return "".join(parts).strip()


def junk(seed):
    """Generate low-quality text: symbol-heavy, all-caps or repetitive, depending on the seed."""
    words = prose(seed).split()
    corrupted_variants = [
        [f"{word}$$$" for word in words],
        [word.upper() + "!!" for word in words],
    ]
    return " ".join([*corrupted_variants, words[:3] * 40][seed % 3])


def make_near_duplicate(text, every, seed=0):
    """Return a copy of ``text`` with every nth word replaced, where n is ``every``."""
    words = text.split()
    for position in range(seed % every, len(words), every):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal or output columns."""
    names = "key row node size score start ids draw block before amount count label root content"
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in names.split()))


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(name, text):
    """Return the token IDs from encoding the full text directly with the tokenizers library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
