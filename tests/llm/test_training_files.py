"""Conversation trees, token files and fill-in-the-middle examples, against
plain versions and exact round trips on made-up rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingkit.llm.conversation_tree import BLOCK_TURNS, CHUNK_IDS, prefix_tree
from filingkit.llm.fill_in_middle import STRIDE, LineIndex, Marks, fill_in_middle, restored
from filingkit.llm.token_files import read_token_files, write_token_files

ODD = [None, "", "\n", "\n\n a", "漢字\U0001f600\r\nb\n", "has <S> inside", "no break", "x" * 50_000 + "\n" + "y z. " * 9000]


def plain_tree(conversations):
    """Nodes by walking all conversations (id -> list of role and text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        found = members[node]
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        own = (len(found) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[n] for n in below[node])
        ends = sorted(c for c in found if len(conversations[c]) == len(node))
        rows.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(below[node]), leaves[node], saved[node],
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_tree_matches_a_walk_over_all_conversations(spark):
    # Made-up turns from few words, so that beginnings of all lengths are shared, across block borders too.
    rng = random.Random(5)
    lengths = [0, 1, 2, BLOCK_TURNS - 1, BLOCK_TURNS, BLOCK_TURNS + 1, 2 * BLOCK_TURNS, 3 * BLOCK_TURNS + 2]
    common = [("user" if k % 2 else "bot", "a b c"[:1 + 2 * (k % 3)]) for k in range(40)]
    conversations = {}
    for conv in range(120):
        turns = common[:rng.choice(lengths)]
        conversations[conv * (CHUNK_IDS // 50)] = turns + [("user", rng.choice(["x", "y y", ""]))] * rng.choice([0, 0, 1, 9])
    rows = [(c, k or None, role, text or None, "extra") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no conversation", "extra")], "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(c,) for c, t in conversations.items() if not t], "conv_id long")
    got = [tuple(r) for r in prefix_tree(turns, silent).collect()]
    want = plain_tree(conversations)
    assert len(got) == len(want) and set(got) == want


def test_tree_of_nothing_is_empty_and_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert prefix_tree(turns.where("false")).count() == 0
    assert sorted((r.depth, r.n_convs) for r in prefix_tree(turns).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_skip_list_finds_the_same_places_as_joined_lines():
    rng = random.Random(3)
    for n in [0, 1, STRIDE, STRIDE + 1, STRIDE ** 2 + 3, 700]:
        text = "".join("é" * rng.randint(0, 5) + "\n" for _ in range(n)) + rng.choice(["", "end"])
        lines, index = re.findall(r"[^\n]*\n|[^\n]+", text), LineIndex(text)
        assert index.n_lines == len(lines)
        assert [index.points_before(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k])) for k in range(len(lines) + 1)]


@pytest.mark.parametrize("marks", [Marks(), Marks("<|pre|>", "<|suf|>", "<|mid|>")])
def test_examples_give_back_their_text(spark, marks):
    rows = [(i, t, "old") for i, t in enumerate(ODD * 4)] + [(None, "a\nb", "old"), (3, "a\nb", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs, seed=1, marks=marks).withColumn("again", restored(F.col("example"), F.col("form"), marks)).collect()
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert r.again == (r.text or "")
        if r.form == "plain":
            assert r.example == r.again and r.prefix_chars is None
        else:
            parts = [r.again[:r.prefix_chars], r.again[r.prefix_chars:r.prefix_chars + r.middle_chars], r.again[r.prefix_chars + r.middle_chars:]]
            prefix, middle, suffix = (m + p for m, p in zip((marks.prefix, marks.middle, marks.suffix), parts))
            assert r.example == (prefix + suffix if r.form == "psm" else suffix + prefix) + middle
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("name, by_word, end_id", [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)])
def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path, name, by_word, end_id):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, "It's odd, isn't it?  U.S.A. 3.5 (e.g. x).", "<|endoftext|>, é.", "same", "same"]
    rows = [(None, "first", 0), *((i * 7 % 11, t, i) for i, t in enumerate(texts)), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    write_token_files(docs, f"file://{tmp_path}/files", file, end_id, by_word)
    got = sorted(read_token_files(spark, f"file://{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(len(x.ids) // 4 for x in got[:k]) for k in range(len(got))]
    tokenizer = Tokenizer.from_file(file)
    want = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_no_documents_give_empty_token_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/none", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
