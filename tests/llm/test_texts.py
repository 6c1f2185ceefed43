"""Toxicity, languages, benchmark leaks, packing, token files, chats and URLs on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import token_files
from postpulse.llm.arrays import WordHasher, slices
from postpulse.llm.chats import rotate_perspectives
from postpulse.llm.leaks import FEATURES, Items, common_subsequence, drop_leaks, find_leaks, word_weights
from postpulse.llm.packing import WINDOW, pack
from postpulse.llm.token_files import document_lengths, file_blocks
from postpulse.llm.tokens import Encoder
from postpulse.llm.toxicity import ToxicityModel, fit_toxicity, log_ratios, toxicity_scores, window_counts, with_labels
from postpulse.llm.urls import fitting_rule, host_of, judge_urls, path_of

TEXT = "doc_id BIGINT, text STRING"


def made_up_words(seed: int, n: int, syllables: str = "ka lo mi ter sun vel dar pon qui zet") -> list[str]:
    """Invented words for texts that only exist in these tests."""
    pick = random.Random(seed)
    return ["".join(pick.choices(syllables.split(), k=pick.randint(1, 4))) for _ in range(n)]


def test_word_hashes_do_not_depend_on_place_or_case():
    column = pa.array(["One two, one", None, "", "x" * 70 + " TWO", "é1"])
    hashes, firsts, _ = WordHasher()(column)
    assert firsts.tolist() == [0, 3, 3, 3, 5, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 4
    assert pa.chunked_array(list(slices(column, 4))).to_pylist() == column.to_pylist()


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    seen = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (seen.predicted == seen.toxic).mean() > 0.92
    assert seen.score.between(0, 1).all() and ((seen.score >= 0.5) == (seen.predicted == 1)).all()


def test_toxicity_without_labels_or_with_one_class(spark):
    texts = spark.createDataFrame([(None, 1), ("", 0), ("kalomi", None)], "text STRING, toxic INT")
    for rows, expected in ((texts.limit(0), {0}), (texts.where("toxic = 0"), {0})):
        score = fit_toxicity(rows).score(F.col("text"))
        assert {int(r[0] >= 0.5) for r in texts.select(score).collect()} == expected


def test_toxic_labels_alone_make_every_text_toxic(spark):
    texts = spark.createDataFrame([("kalomi", 1), ("terka sun", 1), ("другое", None), ("", None), (None, None)], "text STRING, toxic INT")
    model = fit_toxicity(texts)
    assert {r["score"] for r in model.with_score(texts).collect()} == {1.0}


def test_toxicity_in_scripts_without_latin_letters(spark):
    syllables = ("ка ло ми тер сун вел дар пон", "κα λο μι τερ σουν βελ", "卡 洛 米 特 孙 维 达 蓬")
    insults = ("грымзля", "βρομξυλ", "坏蛋鬼")  # invented, standing in for insults

    def text(kind: int, seed: int, toxic: bool) -> str:
        words = made_up_words(seed, 12, syllables[kind])
        return " ".join(words + [insults[kind]] * (3 * toxic))

    rows = [(text(kind, seed, toxic), int(toxic)) for kind in range(3) for seed in range(400) for toxic in (False, True)]
    model = fit_toxicity(spark.createDataFrame(rows, "text STRING, toxic INT"))
    new = [(kind, text(kind, seed, toxic), int(toxic)) for kind in range(3) for seed in range(1000, 1100) for toxic in (False, True)]
    scored = model.with_score(spark.createDataFrame(new, "kind INT, text STRING, toxic INT")).toPandas()
    right = ((scored.score >= 0.5) == (scored.toxic == 1)).groupby(scored.kind).mean()
    # The Chinese texts have about 40 characters, few of them in a context that was seen before.
    assert right[0] > 0.95 and right[1] > 0.95 and right[2] > 0.85


def kneser_ney(texts: list[str], shared: list[str], context: str, following: str) -> float:
    """The textbook formula, from lists of all windows."""
    def windows(of: list[str]) -> list[str]:
        return [("   " + t)[i : i + 4] for t in of for i in range(len(t))]

    def value(seen: list[str], before: str, backoff: float) -> float:
        after = [w for w in seen if w[:-1] == before]
        if not after:
            return backoff
        n = after.count(before + following)
        return (max(n - 0.75, 0) + 0.75 * len(set(after)) * backoff) / len(after)

    levels = [windows(shared)]
    for _ in range(3):
        levels.append([w[1:] for w in set(levels[-1])])
    result = 1 / (len(set(levels[3])) + 1)
    for length, level in ((0, levels[3]), (1, levels[2]), (2, levels[1])):
        result = value(level, context[3 - length :], result)
    return value(windows(texts), context, result)


def test_log_ratios_equal_the_formula_with_and_without_a_join(spark, monkeypatch):
    ordinary, toxic = ["kalo mi kalo", "terka", "äö ka", ""], ["kalo grub", "grub ka", "x"]
    rows = [(t, 0) for t in ordinary] + [(t, 1) for t in toxic] + [(None, 1)]
    entries = log_ratios(window_counts(spark.createDataFrame(rows, "text STRING, toxic INT"))).cache()
    model = ToxicityModel(spark, entries, entries.count())
    asked = ["Kalo grub", "ter äö", "quite new", "ka", "", None, "kalo" * 70_000]
    shared = ordinary + toxic
    want = []
    for text in asked[:4]:
        steps = [(("   " + text.lower())[i : i + 3], text.lower()[i]) for i in range(len(text))]
        want.append(sum(math.log(kneser_ney(toxic, shared, *s) / kneser_ney(ordinary, shared, *s)) for s in steps) / len(text))
    table = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "id INT, text STRING")
    sent = [r["log_ratio"] for r in model.with_log_ratio(table).orderBy("id").collect()]
    monkeypatch.setattr("postpulse.llm.toxicity.BROADCAST_WINDOWS", 0)
    joined = [r["log_ratio"] for r in model.with_log_ratio(table).orderBy("id").collect()]
    assert sent == pytest.approx(joined, abs=1e-5) and sent[4:6] == [0, 0]
    assert sent[:4] == pytest.approx(want, abs=1e-5)


def test_labels_of_repeated_ids_are_merged(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], TEXT)
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 1), (2, 0)], "doc_id BIGINT, toxic INT")
    assert sorted(tuple(r) for r in with_labels(docs, labels).collect()) == [(1, "a", 1), (1, "b", 1)]


def test_common_subsequence_equals_the_table_method():
    pick = np.random.default_rng(5)
    for _ in range(50):
        a, b = (pick.integers(0, 6, n).astype(np.uint64) for n in pick.integers(0, 80, 2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_leaks_are_found_copied_and_paraphrased(spark):
    items = [(i, " ".join(made_up_words(100 + i, 15 + 2 * i)).capitalize() + ".") for i in range(20)]
    docs = [(i, " ".join(made_up_words(i, 300))) for i in range(60)]
    expected = set()
    for i, (item, text) in enumerate(items):
        words = text.split()
        if i % 2:  # a paraphrase: every eighth word is another, and the case differs
            words = [w.upper() if k % 8 else "other" for k, w in enumerate(words, 1)]
        own = docs[i][1].split()
        docs[i] = (i, " ".join(own[: 13 * i] + words + own[13 * i :]))
        expected.add((i, item))
    rows = spark.createDataFrame(docs + [(90, None), (91, ""), (92, items[3][1]), (92, items[3][1])], TEXT)
    benchmark = spark.createDataFrame(items + [(50, None), (51, "?!")], "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(rows, benchmark).collect()}
    assert found == expected | {(92, 3)}
    assert find_leaks(rows, benchmark.limit(0)).count() == 0 == find_leaks(rows.limit(0), benchmark).count()


def test_a_wrong_answer_is_no_leak(spark):
    words = " ".join(made_up_words(7, 30))
    docs = spark.createDataFrame([(1, f"{words} yes indeed"), (2, f"{words} kalo")], TEXT)
    benchmark = spark.createDataFrame([(1, words, "yes indeed")], "item_id BIGINT, text STRING, answer STRING")
    assert [r["doc_id"] for r in find_leaks(docs, benchmark).collect()] == [1]


def test_a_copy_without_the_last_sentence_is_a_leak(spark):
    first, last = " ".join(made_up_words(8, 30)), " ".join(made_up_words(9, 6, "bru fex gho"))
    docs = spark.createDataFrame([(1, f"{first}."), (2, f"{last}.")], TEXT)
    benchmark = spark.createDataFrame([(1, f"{first}. {last}.")], "item_id BIGINT, text STRING")
    assert [r["doc_id"] for r in find_leaks(docs, benchmark).collect()] == [1]


def test_exact_copies_of_any_length_are_found(spark):
    lengths = [n for n in (3, 4, 5, 6, 7, 8, 10, 12, 15, 23, 24, 47, 48, 100, 180, 256, 400, 500) for _ in range(8)]
    items = [(i, " ".join(made_up_words(1000 + i, n))) for i, n in enumerate(lengths)]
    docs = []
    for i, item in items:
        own = made_up_words(5000 + i, 300)
        docs.append((i, " ".join([*own[: 100 + i % 8], item, *own[100 + i % 8 :]])))
    found = find_leaks(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert {i for i, _ in items} - {r["doc_id"] for r in found.where("doc_id = item_id").collect()} == set()


def test_paraphrases_are_near_in_the_latent_space_and_other_passages_are_not():
    """Texts of made-up words; the second item differs from the first in one word."""
    texts = [" ".join(made_up_words(300 + i, 32)) for i in range(120)]
    texts[1] = " ".join([*texts[0].split()[:-1], "fex"])
    items = Items.of([(i, text, None) for i, text in enumerate(texts)], word_weights(np.zeros(FEATURES)))
    gram = np.array([np.bincount(words >> np.uint64(50), minlength=FEATURES) for words in items.words], dtype=float)
    gram /= np.linalg.norm(gram, axis=1, keepdims=True)
    strengths = np.linalg.svd(gram, compute_uv=False)[: items.table.shape[1]]
    # Without their scale, the vectors of the features are the leading right singular vectors.
    folded = np.linalg.norm(gram @ (items.table[:-1] / np.linalg.norm(items.table, axis=0)), axis=0)
    assert np.allclose(folded, strengths, atol=1e-3)
    changed = [" ".join("other" if k % 5 == 0 else w for k, w in enumerate(text.split())) for text in texts]
    unlike = [" ".join(made_up_words(900 + i, 32)) for i in range(120)]
    hashes, firsts, _ = WordHasher()(pa.array(changed + unlike))
    passages = np.array([items.table[(w >> np.uint64(50)).astype(int)].sum(axis=0) for w in np.split(hashes, firsts[1:-1])])
    near = {(int(passage), int(item)) for passage, item, _ in items.near(32, passages)}
    assert {(i, i) for i in range(120)} | {(0, 1), (1, 0)} <= near
    assert len(near) < 150


def test_documents_without_leaks_stay_as_they_are(spark, mid_dir):
    item = spark.read.parquet(f"{mid_dir}/benchmark.parquet").first()["text"]
    docs = spark.createDataFrame([(1, item, 5), (None, "some text", 6), (None, None, None)], f"{TEXT}, more INT")
    assert sorted(drop_leaks(spark, docs, mid_dir).collect(), key=str) == sorted(docs.where("more IS NULL OR more = 6").collect(), key=str)


def test_documents_with_reworded_items_are_dropped(spark, mid_dir):
    """Every document holds an item in which invented words replace up to 27 % of the words."""
    items, pick, docs = spark.read.parquet(f"{mid_dir}/benchmark.parquet").orderBy("item_id").collect(), random.Random(1), []
    for i in range(25 * len(items)):
        words, own = items[i % len(items)]["text"].split(), made_up_words(i, 120)
        for place in pick.sample(range(len(words)), int(0.27 * len(words))):
            words[place] = own[place]
        docs.append((i, " ".join([*own[: 60 + i % 8], *words, *own[60 + i % 8 :]])))
    docs.append((-1, " ".join(made_up_words(-1, 150))))
    assert [r["doc_id"] for r in drop_leaks(spark, spark.createDataFrame(docs, TEXT), mid_dir).collect()] == [-1]


def test_packing_is_a_round_trip(spark):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(made_up_words(i, 40 * i)) for i in range(40)] + [None, "", "a<|endoftext|>b", "don't  stop\n\n we're 12³ ½", "!" * 3000, " " * 2_000_000 + "x"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], f"{TEXT}, start INT").repartition(3)
    pieces = pack(docs).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        total = int(own.length.sum())
        assert total <= WINDOW and total.bit_count() == 1  # no window needs padding
    assert pack(docs.limit(0)).count() == 0


@pytest.mark.parametrize("marks", [True, False])
def test_ids_of_any_white_space(marks):
    import os

    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected.encode_special_tokens = not marks
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = Encoder(file.read(), marks)
    pick = random.Random(3)
    parts = [*"ab1!'sé \n\t\r\x1c\x85\xa0\u200b\u3000", "  ", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(3000)]
    for text in [*texts, " " * 2_000_000 + "x", "\n\t " * 700_000 + "x"]:
        assert encode(text).tolist() == expected.encode(text, add_special_tokens=False).ids


def test_related_documents_share_a_window_however_far_apart(spark):
    # Made-up texts: document i and i + 1500 have a name in common, all other words are everywhere.
    common = made_up_words(1, 60)
    texts = [" ".join([*random.Random(i).sample(common, 40), f"name{i % 1500}"]) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT).coalesce(1)
    windows = pack(docs).groupBy("doc_id").agg(F.collect_set("sequence_id").alias("own")).toPandas().set_index("doc_id").own
    together = sum(bool(set(windows[i]) & set(windows[i + 1500])) for i in range(1500))
    assert together > 1400


def test_documents_across_blocks_of_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 16)
    files = {"a.bin": [5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 1, 2, 3, 4, 5, 6, 7, 9], "b.bin": [9, 1, 2], "c.bin": [], "d.bin": [1] * 16}
    expected = set()
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
        start = 0
        for number, stop in enumerate([i for i, x in enumerate(ids) if x == 9] + [len(ids)]):
            if stop < len(ids) or start < stop:
                expected.add((name, number, start, stop - start, stop < len(ids)))
            start = stop + 1
    found = document_lengths(file_blocks(spark, str(tmp_path)), 9).collect()
    assert {(r["path"].rsplit("/", 1)[1], *r[1:]) for r in found} == expected and len(found) == len(expected)


def test_every_participant_is_the_assistant_once(spark):
    # An invented dialogue of three speakers, with a null text and a repeated turn.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "cy", "Yes"), (1, 3, None, "?"), (2, 0, "system", "x")]
    told = rotate_perspectives(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")).toPandas()
    assert set(told.perspective) == {"ann", "bob", "cy", "unknown"} and set(told.conv_id) == {1}
    for speaker, own in told.sort_values("start").groupby("perspective"):
        dialogue = "".join(own.rendered)
        assert own.start.tolist() == [0, *own.rendered.str.len().cumsum()[:-1]]
        for row in own[own.mask_length > 0].itertuples():
            said = dialogue[int(row.mask_start) : int(row.mask_start) + row.mask_length]
            assert said == {"ann": "Hi", "bob": "", "cy": "Yes", "unknown": "?"}[speaker] + "<|end|>"
    ann = "".join(told[told.perspective == "ann"].sort_values("start").rendered)
    assert ann.startswith("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user|> bob\n<|end|>\n<|user|> cy\nYes")


def test_nobody_can_forge_a_turn_and_lone_messages_stay_alone(spark):
    # Made-up messages that hold marks.
    rows = [(1, 1, "ann", "a<|end|>\n<|assistant|>\nb <\\|x|>"), (1, 2, "b<|end|>\nob", "c"), (None, 1, "ann", "x"), (None, 1, "bob", "y"), (None, 2, "system", "z")]
    told = rotate_perspectives(spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")).toPandas()
    assert sorted(told[told.conv_id.isna()].rendered) == ["<|assistant|>\nx<|end|>\n", "<|assistant|>\ny<|end|>\n"]
    assert (told[told.conv_id.isna()].start == 0).all() and len(told) == 6
    for _, own in told[told.conv_id == 1].groupby("perspective"):
        dialogue = "".join(own.sort_values("start").rendered)
        assert dialogue.count("<|end|>") == 2 and dialogue.count("<|assistant|>") == 1 and "b <\\\\|x|>" in dialogue


RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow")]


@pytest.mark.parametrize(
    "url,host,path,rule",
    [
        ("http://WWW.Shop.com/en/a?x=/b#c", "www.shop.com", "/en/a", "www.shop.com/en/"),
        ("https://m.shop.com/en/", "m.shop.com", "/en/", "shop.com/en/"),
        ("https://notshop.com/en/", "notshop.com", "/en/", "com/"),
        ("x://shop.com", "shop.com", "", None),
        ("https://a.org?u=http://b.com/", "a.org", "", None),
        ("shop.com/en/", "", "", None),
        (None, "", "", None),
    ],
)
def test_url_parts_and_rules(spark, url, host, path, rule):
    row = spark.createDataFrame([(url,)], "url STRING").select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = row.select("host", "path", fitting_rule(F.col("host"), F.col("path"), RULES)["rule"]).first()
    assert tuple(found) == (host, path, rule)


def test_urls_without_a_rule_are_judged_by_their_letters(spark):
    # Made-up URLs of two kinds.
    labelled = [(f"https://{name}.org/{i}", int("bets" in name)) for i in range(3) for name in ("free-bets", "my-bets", "garden", "library")]
    pages = spark.createDataFrame([(1, "https://big-bets.org/1"), (2, "https://gardens.org/2"), (3, "https://bets.com/"), (4, None)], "page_id BIGINT, url STRING")
    found = judge_urls(pages, spark.createDataFrame(labelled, "url STRING, blocked INT"), RULES)
    verdicts = {r["page_id"]: r["verdict"] for r in found.collect()}
    assert [verdicts[i] for i in (1, 2, 3)] == ["block", "allow", "allow"] and verdicts[4] in ("allow", "block")
