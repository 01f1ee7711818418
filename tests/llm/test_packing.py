import os
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowlens.llm.packing import SumOfSquares, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_give_back_every_document(documents, vocabulary):
    texts = ["a short text.", "", None, "It's 12 ﬁne é words\x1cjoined " * 90, "long " * 5000, "ΟΔΟΣ <|endoftext|> 漢字",
             "same", "same", "İstanbul\u0085x　y 'S"]
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = pack_documents(documents(enumerate(texts)).repartition(3), vocabulary, capacity=256).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want
        assert {r.doc_tokens for r in own} == {len(want)}
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]


def test_sequences_have_no_gaps_and_no_padding(documents, vocabulary):
    docs = documents((i, "word " * (i * 37 % 300)) for i in range(400)).coalesce(2)
    rows = pack_documents(docs, vocabulary, capacity=256, max_open=20).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_level_has_the_least_sum_of_squares():
    draw = np.random.default_rng(4)
    for _ in range(500):
        packer = SumOfSquares(16, 100, None)
        packer.counts[1:16] = draw.integers(0, 4, 15)
        size = int(draw.integers(1, 16))

        def squares(level):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 16
            return (counts ** 2).sum()

        allowed = [0, *(level for level in range(1, 17 - size) if packer.counts[level])]
        assert squares(packer.level_for(size)) == min(map(squares, allowed))


def test_empty_table(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary).count() == 0
