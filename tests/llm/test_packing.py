import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourloom.llm.packing import closest_filling, pack, plan
from hourloom.llm.tokens import read_ranks, tokenizer

ODD = [None, "", " ", "  a", "a  b", "a \n\n b\t c", "a  b 　c", "don't stop", "end <|endoftext|> end<|endoftext|>", "é" * 300, "x" * 3000, "1 22  333\r\n", "🙂 🙂🙂"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_match_the_published_tokenizer(reference):
    rng = random.Random(4)
    encode = tokenizer(read_ranks()).encode
    texts = [t for t in ODD if t is not None] + ["".join(rng.choices("ab é'1.,\n\t -s", k=60)) for _ in range(400)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_filling_is_the_closest():
    rng = random.Random(6)
    for _ in range(60):
        counts = Counter(rng.choices(range(1, 12), k=5))
        room = rng.randrange(30)
        used = closest_filling(counts, room)
        sums = [sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values()))]
        assert used <= counts and sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)


def test_plan_leaves_little_room():
    rng = random.Random(7)
    counts = Counter(int(rng.lognormvariate(5, 1)) % 2000 + 1 for _ in range(5000))
    counts[700] += 1_000_000
    rows = plan(counts, 2048)
    total, sequences = sum(n * k for n, k in counts.items()), max(r[3] + (r[2] - r[1]) // r[4] for r in rows)
    assert sequences <= 1.02 * (500_000 + (total - 700_000_000) // 2048)


def test_every_token_lies_in_one_piece(spark, docs, reference):
    rng = random.Random(8)
    rows = list(enumerate([*ODD, *(" ".join(rng.choices(["word", "Other,", "ñandú"], k=rng.choice([1, 9, 400]))) for _ in range(80))]))
    rows += [(None, "no id"), (900, "twice"), (900, "twice")]
    got = pack(docs(rows).withColumnRenamed("lang", "length"), window=64).collect()
    filled, texts = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        texts[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
    for parts in filled.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(parts)] and ends[-1] <= 64
    for id_, text in rows:
        whole = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(texts[id_])
        parts = parts[::2] if id_ == 900 else parts
        assert [i for _, _, ids in parts for i in ids] == whole and {n for _, n, _ in parts} == {len(whole)}
    assert pack(docs([])).count() == 0
