"""Alignments and their scores equal a plain computation with both tokenizers."""

import os
from collections import Counter
from dataclasses import replace

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saaspulse.llm import token_alignment
from saaspulse.llm.token_alignment import align_and_score
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [
    *("It's 3 o'clock\tin THE  morning. ", " a  b\n  c \r\n  d", "  ", " ", "x\n\n y ... ...", "hahahahahaha ha" * 9, "ahahahahahahah" * 30),
    *("漢字かな交じり文 と かな" * 20, "<|endoftext|> <s> <0x0A> plain", "has ▁ a mark", "é é \x00 \x1c.", "ﬁne ½ 🙂🙂", "the the the of the"),
]


def plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    aligned, counts = [], Counter()
    for key, text in rows:
        data = b" " + (text or "").encode()
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups, left, right, links = [], [], [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == data:
            ends, end = {}, 0
            for i, x in zip(ids_b, bytes_b):
                end += len(x)
                ends[end] = i
            end, rest = 0, list(ends.items())
            for i, x in zip(ids_a, bytes_a):
                end, left = end + len(x), [*left, i]
                if end in ends:
                    right = [y for e, y in rest if e <= end]
                    rest = rest[len(right) :]
                    groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                    links += [(p, q) for p in left for q in right]
                    left = []
        else:
            ids_a = ids_b = []
        counts.update(set(links))
        aligned.append((key, len(ids_a), len(ids_b), ";".join(groups), len(groups), links))
    highest = {}
    for (p, _), n in counts.items():
        highest[p] = max(n, highest.get(p, 0))
    return Counter(
        (key, n_a, n_b, n, len(links), groups, sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links))
        for key, n_a, n_b, groups, n, links in aligned
    )


def test_alignments_equal_a_plain_computation(spark, monkeypatch):
    rows = [*ODD_TEXTS, *enumerate(TEXTS, 10), *((i, f"the {i} of {i * 7919} words, word{i % 3} and more") for i in range(100, 160))]
    got = Counter(map(tuple, align_and_score(documents(spark, rows)).collect()))
    assert got == plain(rows)


def test_runs_may_end_anywhere(spark, monkeypatch):
    rows = [(i, f"some text {i % 5} of the run") for i in range(20)]
    whole = align_and_score(documents(spark, rows, 1)).collect()
    parts = align_and_score(documents(spark, rows, 7)).collect()
    assert sorted(whole) == sorted(parts) and Counter(map(tuple, whole)) == plain(rows)
    assert token_alignment.RUN_BYTES > 0


def test_distinct_words_are_encoded_once_and_together():
    folder, calls = os.environ["TOKENIZER_DIR"], []
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        both = token_alignment._byte_level(a.read()), token_alignment._pieces(b.read())
    run = token_alignment._Run(*[replace(tokens, encode=lambda text, t=tokens: calls.append(text) or t.encode(text)) for tokens in both])
    for _ in range(2):
        run.add(pa.array([f"some words and {'abcde'[i % 5]}" for i in range(1000)], pa.large_string()), False)
    assert len(calls) == 2 and len(run.known) == 8


def test_empty_table(spark):
    assert align_and_score(documents(spark, [])).count() == 0
