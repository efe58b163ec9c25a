"""Token alignment against a byte-by-byte one with the tokenizers' own encoders."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderstar.llm import alignment as module
from orderstar.llm.alignment import ByteLevel, PieceModel, align_tokens, with_link_counts

# Made up for the test: odd white space, emoji, special tokens, byte tokens written out.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "Hello world, it's John's 2nd try!!", "a  b   c\n d \n\n  e\t f  ",
    "naïve café ǅ ½ ² 一二三 ١٢٣ 👩‍👩‍👧 é ﬁ", "x" * 3000 + " yz" * 900, "<0x41> <s>a</s> <unk> <|endoftext|> b",
    "▁a ▁", "\x00\x01\x7f\r\n", "nbsp\xa0 em　wide \x85 \x1c", "the the the the", "the the",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, library, model, bytes_a, bytes_b):
    """Groups as text and the linked id pairs, from the owner of every single byte."""
    a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    spelt = [b"".join(x[n] for n in ids) for ids, x in ((a, bytes_a), (b, bytes_b))]
    if not text or any(s != f" {text}".encode() for s in spelt):
        return "", [], [], []
    owner_a = np.repeat(np.arange(len(a)), [len(bytes_a[n]) for n in a])
    owner_b = np.repeat(np.arange(len(b)), [len(bytes_b[n]) for n in b])
    links = sorted(set(zip(owner_a.tolist(), owner_b.tolist())))
    ends = {n + 1 for n in range(len(owner_a)) if n + 1 == len(owner_a) or (
        owner_a[n] != owner_a[n + 1] and owner_b[n] != owner_b[n + 1])}
    groups, start = [], 0
    for end in sorted(ends):
        groups.append("|".join(",".join(str(ids[n]) for n in dict.fromkeys(owner[start:end].tolist()))
                               for ids, owner in ((a, owner_a), (b, owner_b))))
        start = end
    return ";".join(groups), [(a[i], b[j]) for i, j in links], a, b


@pytest.mark.parametrize("held", [module.HELD_PAIRS, 40])  # with 40, most pairs are joined
def test_matches_plain_alignment(spark, monkeypatch, paths, held):
    monkeypatch.setattr(module, "HELD_PAIRS", held)
    draw = np.random.default_rng(1)
    texts = [*TEXTS, *("".join(draw.choice(list("aeinst  é\n'1.一"), n)) for n in draw.integers(1, 80, 60))]
    library, model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    tables = ByteLevel(paths[0]).bytes, PieceModel(paths[1]).bytes
    wanted = [plain_alignment(text, library, model, *tables) for text in texts]
    counts = Counter(pair for _, links, _, _ in wanted for pair in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "key long, text string, groups string").repartition(3)
    got = {r.key: r for r in with_link_counts(align_tokens(frame, *paths).checkpoint()).collect()}
    assert len(got) == len(texts)
    for n, (groups, links, a, b) in enumerate(wanted):
        r = got[n]
        assert (r.groups, r.n_a, r.n_b) == (groups, len(a), len(b)), texts[n]
        assert (r.n_groups, r.n_links) == (groups.count("|"), len(links))
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_long_runs_and_empty_tables(spark, paths):
    rows = [(1, "b" + " " * 1_200_000 + "a"), (1, "é" * 200_000)]
    got = align_tokens(spark.createDataFrame(rows, "key long, text string"), *paths).collect()
    assert all(r.n_a > 0 and len(r.linked_a) == r.n_a + r.n_b - r.n_groups for r in got)
    empty = align_tokens(spark.createDataFrame([], "key long, text string"), *paths).checkpoint()
    assert with_link_counts(empty).count() == 0
