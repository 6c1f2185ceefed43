"""Public tokenizers inside tasks: texts to token ids as numpy arrays."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The byte-level vocabularies' published pattern for splitting a text before merging, without its
# rule that white space leaves its last character to the word after it. Texts are cut there first:
# the rule needs a search that runs out of stack on very long white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
END_OF_TEXT = {"<|endoftext|>": 50256}


def load_ranks(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A vocabulary of byte sequences and ranks (under 1 MB), sent to the executors.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Token ids of a text. With ``marks``, an end-of-text mark written in the text is that one token."""

    def __init__(self, ranks: bytes, marks: bool = True):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._marks = set(END_OF_TEXT) if marks else set()
        no_mark = "".join(f"(?!{re.escape(mark)})" for mark in self._marks)  # a mark ends the text before it
        self._last_white = re.compile(f"[{WHITE}](?=[{WHITE}]{no_mark}[^{WHITE}])")
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=END_OF_TEXT)

    def __call__(self, text: str | None) -> np.ndarray:
        text = text or ""
        cuts = [match.end() for match in self._last_white.finditer(text)]
        parts = [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]
        ids = [self._encoding.encode_to_numpy(part, allowed_special=self._marks, disallowed_special=()) for part in parts]
        return np.concatenate(ids) if cuts else ids[0]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token by its id."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab)]
