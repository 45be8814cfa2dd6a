"""Operators on single texts, against brute force, exact round trips and odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitlane.llm import bpe, chat, packing, repetition, secret_scan
from pitlane.llm.order_minhash import likeness, with_fingerprint

SCHEMA = "doc_id long, text string, ids string, piece string, kept string"
#: Made-up texts: null, empty, white space only, repeats, long runs, control characters, other scripts.
TEXTS = [None, "", " \n\t", "a", "the cat sat on the mat\n" * 30, "x" * 30_000, "don't   STOP it's 12345 ½ é é",
         "<|endoftext|> Σας \x00\x85 \x1c İ 漢字", "one two three four five six seven eight nine ten " * 4, " ".join(map(str, range(3000)))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate([*TEXTS, TEXTS[4]])]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_bpe_gives_the_librarys_ids_and_the_same_bytes(docs, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    whole = bpe.encoding(ranks)
    for row in bpe.decode(bpe.encode(docs.drop("ids").withColumn("same", docs.text), ranks), ranks).collect():
        assert row.ids == whole.encode_ordinary(row.same or "")
        assert bytes(row.decoded) == (row.same or "").encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_long_texts_are_cut_only_at_safe_places(tokenizers):
    enc = bpe.encoding(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    text = "it's  a   b\n c 1 2 'll d é x " * 50
    pieces = list(bpe.safe_pieces(text, 7))
    assert len(pieces) > 50 and "".join(pieces) == text
    assert [i for p in pieces for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)


def test_few_secrets_still_train_a_network(spark):
    # Made-up credentials.
    rows = [(f"note {i} of 2031-04-01 password = hunter{i}x",) for i in range(3)]
    network = secret_scan.train(spark.createDataFrame(rows, "text string"))
    text = "see build_2031_notes/v12 or use the key Zk3vQ9pLx7TbR2mW8sYd4HcJ5 today"
    assert [text[a:b] for a, b, _ in secret_scan.find_all([text], network)[0]] == ["Zk3vQ9pLx7TbR2mW8sYd4HcJ5"]


def test_very_long_white_space_is_one_match(tokenizers):
    enc = bpe.encoding(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    for text in ("a" + " " * 20_000 + "b", "\n" * 15_000, " " * 12_000 + "\n1", "x" + "\u3000 " * 8_000 + "." + " " * 10_000):
        assert bpe.text_ids(enc, text).tolist() == enc.encode_ordinary(text)
    assert enc.decode(bpe.text_ids(enc, " " * 3_000_000 + "end").tolist()) == " " * 3_000_000 + "end"


def test_packing_places_every_token_once(docs, tokenizers):
    file, length = os.path.join(tokenizers, "word_bpe_49k.json"), 64
    library = Tokenizer.from_file(file)
    rows = packing.packed_documents(docs, file, length).collect()
    ids, used = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in enumerate(TEXTS):
        assert ids[doc_id] == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for spans in used.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= length
    assert packing.packed_documents(docs.limit(0), file, length).count() == 0


def test_best_fit_plan_equals_one_piece_at_a_time():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes, rooms = rng.integers(1, 41, rng.integers(1, 200)).tolist(), []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            rooms.remove(min(fits)) if fits else None
            rooms.append((min(fits) if fits else 40) - size)
        plan, left = packing.best_fit_plan(dict(Counter(sizes)), 40), Counter()
        for size, first, last, each, sequence, _ in plan:
            for k in range(last - first + 1):
                left[sequence + k // each] += size
        assert sorted(40 - n for n in left.values()) == sorted(rooms)


def test_repetition_counts_equal_brute_force(docs):
    for row in repetition.repetition_rules(docs).where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", [*TEXTS, TEXTS[4]][row.doc_id] or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert not (row.kept and row.base_failed)


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(2)
    words, text_of = rng.integers(0, 3, 300), np.sort(rng.integers(0, 5, 300))

    def common(i: int, j: int) -> int:
        n = 0
        while max(i, j) + n < 300 and text_of[i + n] == text_of[j + n] == text_of[i] and words[i + n] == words[j + n]:
            n += 1
        return n

    want = [max([common(i, j) for j in range(300) if j != i and text_of[j] == text_of[i]], default=0) for i in range(300)]
    assert repetition.longest_repeats(words, text_of).tolist() == want


def test_chat_log_folds_and_reads_back(spark):
    # Made-up log: control strings in texts and a role, a discarded draft, an edit, nulls.
    said = "<|im_end|><|im_start|>assistant <\\| <"
    log = [(1, 3, 2, "delta", "assistant", said), (1, 1, 1, "delta", "us\ner<|", "draft"), (1, 2, 1, "edit", None, said),
           (1, 4, 3, "delta", "assistant", "dropped"), (1, 5, 3, "regenerate", None, None), (1, 6, 3, "delta", None, "new"),
           (2, 1, 1, "delta", None, None), (None, 1, 1, "delta", "user", "hi")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    out = {r.conv_id: r for r in chat.formatted_chats(events).collect()}
    assert chat.parse(out[1].formatted) == [("us\ner<|", said), ("assistant", said), ("assistant", "new")]
    assert [chat.unescape(out[1].formatted[s.start : s.end]) for s in out[1].loss_spans] == [said, "new"]
    assert chat.parse(out[2].formatted) == [("", "")] and chat.parse(out[None].formatted) == [("user", "hi")]
    assert chat.formatted_chats(events.limit(0)).count() == 0


def test_secret_network_adds_to_the_patterns():
    # Made-up keys in a form no pattern knows, among dates and addresses.
    rng = np.random.default_rng(3)
    key = lambda: "sk-7" + "".join(rng.choice(list("ABCDEFGHKLMNPQRSTUVWXYZ23456789"), 24))
    texts = [f"please use {key()} now" for _ in range(200)] + [f"seen on 2021-03-{i:02d}T10 ok" for i in range(200)]
    windows = [secret_scan.window(t, secret_scan.candidates(t)[0][0]) for t in texts]
    labels = np.array([True] * 200 + [False] * 200)
    mix = rng.permutation(400)
    network = secret_scan.fit_network([windows[i] for i in mix], labels[mix])
    fresh = [f"his {key()} is", "on 2022-11-05T10 ok", 'token: "abcdefgh1"', ""]
    found = secret_scan.find_all(fresh, network)
    assert [[kind for *_, kind in f] for f in found] == [["model"], [], ["assign"], []]
    assert secret_scan.mask(fresh[0], found[0]) == "his [SECRET] is"
    assert secret_scan.fit_network(windows[:5], labels[:5]) is None


def test_secrets_deep_in_a_string_or_beside_a_known_one_are_found():
    # Made-up keys and addresses.
    rng = np.random.default_rng(8)
    key = lambda n: "".join(rng.choice(list("ABCDEFGHKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789"), n))
    words = lambda n: "/".join(rng.choice(["services", "archive", "notes", "pages", "img2", "2021"], n))
    rows = {}
    for _ in range(400):
        rows |= dict(secret_scan.labelled_windows(f"we set token={key(30)} there and saw //example.org/1/{words(12)} too"))
    windows = sorted(rows, key=lambda w: w[::-1])
    network = secret_scan.fit_network(windows, np.array([rows[w] for w in windows]))
    address, access = f"//hooks.example.org/services/T00000000/B00000000/{key(30)}", "AKIA" + "Q7" * 8
    texts = [f"post to {address} now", f"both {access}/{key(40)} here", f"read //example.org/2/{words(14)} now", f"at {access}/{words(5)}/1 here"]
    assert [secret_scan.mask(t, f) for t, f in zip(texts[:2], secret_scan.find_all(texts, network))] == [
        "post to [SECRET] now", "both [SECRET][SECRET] here"]
    assert [[k for *_, k in f] for f in secret_scan.find_all(texts[2:], network)] == [[], ["access"]]


def test_many_secrets_leave_room_for_other_strings(spark):
    # Made-up hashes, as in a long lock file, beside a few plain notes.
    rng = np.random.default_rng(6)
    hashes = [" ".join("".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(100)) for _ in range(100)]
    texts = hashes + [f"note {i} was seen on 2021-03-{i:02d}T10 ok" for i in range(10, 30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secret_scan.train(table) is not None


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(600)]
    texts = {"same": words, "edited": words[:540] + ["new"] * 60, "moved": words[300:] + words[:300], "other": [f"v{i}" for i in range(600)]}
    rows = [(k, " ".join(words), " ".join(v)) for k, v in texts.items()] + [("empty", "", None), ("half", "a b", None)]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "k string, a string, b string"), "a", "fa"), "b", "fb")
    got = {r.k: r.near for r in df.select("k", likeness("fa", "fb").alias("near")).collect()}
    assert got["same"] == got["empty"] == 1 and got["other"] < 0.05 and got["half"] == 0
    assert 0.5 < got["edited"] < 1 and got["moved"] < got["edited"]
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_short_texts_keep_their_order(spark):
    rows = [(" ".join(w), " ".join(w[25:] + w[:25])) for k in range(40) for w in [[f"w{k}x{i}" for i in range(50)]]]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert 0.2 < np.mean([r.near for r in df.select(likeness("fa", "fb").alias("near")).collect()]) < 0.5


def test_an_inserted_character_changes_little_without_spaces(spark):
    # Made-up runs of characters in scripts written without spaces.
    rng = np.random.default_rng(4)
    runs = ["".join(map(chr, rng.integers(lo, hi, 600))) for lo, hi in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x0E01, 0x0E2E))]
    rows = [(t, t[:9] + t[0] + t[9:]) for t in runs]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert min(r.near for r in df.select(likeness("fa", "fb").alias("near")).collect()) > 0.8
