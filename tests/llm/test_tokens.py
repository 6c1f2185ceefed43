"""Encoding by pair places, fill-in-the-middle and aligned tokens against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm.alignment import align_documents
from postpulse.llm.infill import RankIndex, fill_in_middle, restored_text
from postpulse.llm.pair_merging import encode_and_decode, load_words

ODD = [None, "", " ", "a", "\n\t \n", "The the THE's 12,3", "a<|endoftext|>b <|startoftext|>", "</w> x</w>", "é é ß İΣ ὈΔΥΣΣΕΎΣ", "किसान 農民 🙏🏽",
       "a\x1cb\x1f \x85c\xa0d　e", "<P>", "x<S>y", "<P", "▁a", "<0x41>", "<s> </s> <unk>", "a\x00b", "ab " * 40_000, "z" * 200_000, "!" * 50_000, " " * 100_000]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(11)
    parts = [*"aabBeE 1!'. \n　éΣß", "the ", "ing", "'re ", "<", ">", "<|endoftext|>", "  "]
    return ODD + ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(1500)] + ODD[:8]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, -1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n INT, ids STRING").repartition(3).cache()


def test_ids_and_decoded_texts_equal_those_of_the_library(spark, docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = load_words(spark)
    found = encode_and_decode(docs, words).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(docs.limit(0), words).count() == 0


def test_learned_ranks_are_exact():
    pick = np.random.default_rng(2)
    for n in (0, 1, 2, 1023, 1024, 1025, 50_000):
        offsets = np.cumsum(np.where(pick.random(n) < 0.01, pick.integers(1, 100_000, n), pick.integers(1, 9, n)))
        assert RankIndex(offsets)[np.arange(n)].tolist() == offsets.tolist()


def plain_infill(key: int, text: str) -> tuple:
    """The same rules, one text at a time."""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_the_plain_version_and_can_be_restored(docs, texts):
    formed = fill_in_middle(docs)
    found = formed.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {row["form"] for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:6] == plain_infill(row["doc_id"], text) and row["restored"] == text
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_a_null_id_is_infilled_too(spark):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id BIGINT, text STRING")
    assert len({tuple(row) for row in fill_in_middle(rows).collect()}) == 1


def test_aligned_tokens_equal_the_plain_version(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    expected, counts, signs = {}, Counter(), {c: x for x, c in enumerate(byte_signs())}
    for key, text in enumerate(texts):
        target = f" {text}".encode()
        a, b = library.encode(f" {text}", add_special_tokens=False), pieces.encode(text or "")
        names = [pieces.id_to_piece(i) for i in b]
        spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or b"".join(spelled) != target:
            expected[key] = ([], [], [], "")
            continue
        ends_a = np.cumsum([len(bytes(signs[c] for c in token)) for token in a.tokens]).tolist()
        ends_b = np.cumsum([len(x) for x in spelled]).tolist()
        ends_at = {}
        for end, y in zip(ends_b, b):
            ends_at.setdefault(end, []).append(y)
        common = [end for end in ends_a if end in ends_at]
        ids = a.ids
        links = [(x, y) for x, end in zip(ids, ends_a) for y in ends_at.get(end, ())]
        groups, i, j = [], 0, 0
        for end in common:
            own_a, own_b = [], []
            while i < len(ends_a) and ends_a[i] <= end:
                own_a.append(str(ids[i]))
                i += 1
            while j < len(ends_b) and ends_b[j] <= end:
                own_b.append(str(b[j]))
                j += 1
            groups.append(",".join(own_a) + "|" + ",".join(own_b))
        counts.update(links)
        expected[key] = (ids, b, links, ";".join(groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = align_documents(docs).collect()
    assert len(found) == len(texts) and sum(row["n_a"] == 0 for row in found) < 100
    for row in found:
        a, b, links, groups = expected[row["doc_id"]]
        best = sum(counts[link] == most[link[1]] for link in links)
        assert tuple(row)[1:] == (len(a), len(b), len(links), len(links), best, sum(counts[link] for link in links), groups)
    assert align_documents(docs.limit(0)).count() == 0


def byte_signs() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in a byte-level vocabulary."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]
