"""Token files and packing keep every id of every text."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changeflow.llm import spans
from changeflow.llm.packing import pack
from changeflow.llm.token_files import compress, expand, read_token_files, write_token_files
from changeflow.llm.tokens import ENCODED_AT_ONCE, TextEncoder
from changeflow.workspace import new_run_dir


def encoded(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return Counter((r.doc_id, *library.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())


@pytest.mark.parametrize("ids", [[], [5], [0, 2**32 - 1, 7, 7], list(range(70_000)) * 2])
def test_compressed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(expand(*compress(ids), len(ids)), ids)


def test_token_files_hold_all_ids_in_order(spark, odd_docs, tokenizer):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(odd_docs, path, tokenizer)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == encoded(odd_docs, tokenizer)
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_no_documents_give_no_tokens(spark, no_docs, tokenizer):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(no_docs, path, tokenizer)
    assert read_token_files(spark, path).count() == 0
    assert pack(no_docs, tokenizer).count() == 0


def test_packed_pieces_cover_each_text_once_without_gaps(odd_docs, tokenizer):
    rows = pack(odd_docs, tokenizer, capacity=512, open_windows=2).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 512
    total = sum(len(k) - 1 for k in encoded(odd_docs, tokenizer).elements())
    assert sum(r.length for r in rows) == total
    long = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.start)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in long]).tolist()
    assert (8, *ids) in encoded(odd_docs, tokenizer)


def test_a_worker_holds_few_results_of_the_library_at_once(tokenizer):
    class Counting:
        library, sizes = Tokenizer.from_file(tokenizer), []

        def encode_batch_fast(self, texts, **options):
            self.sizes.append(len(texts))
            return self.library.encode_batch_fast(texts, **options)

    encoder = TextEncoder(tokenizer)
    encoder.tokenizer = Counting()
    texts = [f"w{i}x" for i in range(3 * ENCODED_AT_ONCE + 5)]
    (chunk,) = spans.chunks(pa.array(texts))
    ids, bounds = encoder.encode(chunk)
    assert max(Counting.sizes) <= ENCODED_AT_ONCE
    expected = [e.ids for e in Counting.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
