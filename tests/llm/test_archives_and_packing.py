import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starsieve.llm.packing import TokenBytes, fullest, pack, packed_documents, packing_plan
from starsieve.llm.warc import archived, payload_digest

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_pages_survive_the_archives(spark):
    html = ["<p>ä\r\n\r\nWARC/1.1</p>", "same", "same", None, "", "x" * 3_000_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i} b\r\n", h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, refers_to int")
    rows = {r.page_id: r for r in archived(pages).collect()}
    twin = {1: 2, 3: 4}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), payload_digest(payload))
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", twin[i]) if i in twin else ("response", None))
    assert archived(pages.where("false")).count() == 0


def test_pages_without_id_survive_the_archives(spark):
    pages = spark.createDataFrame([(None, "http://a.example/1", "same"), (None, None, "same"), (1, None, "same"), (2, None, "same"), (None, None, "alone")],
                                  "page_id long, url string, html string")
    rows = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in archived(pages).collect()]
    assert sorted(rows, key=str) == [(1, "revisit", 2, 4), (2, "response", None, 4), *[(None, "response", None, 4)] * 2, (None, "response", None, 5)]


ODD_TEXTS = ["", "a", " a", "a  b", "a   b", "x \n y\n\n z ", "it's 12 o'clock\t now IT'S", "é ü  ñ  ", "<|endoftext|> a<|endoftext|>\n\n b", "\n",
             "漢字\u3000\x85\xa0x\x00 é́ 𝒳", " " * 1_000_000 + "x", "\n" * 500_000, "ab" * 300_000, "=-" * 100_000]


def test_tokens_are_those_of_the_tokenizer_file():
    whole = Tokenizer.from_file(TOKENIZER)
    tokens = TokenBytes(open(TOKENIZER, encoding="utf-8").read())
    random = np.random.default_rng(0)
    mixed = ["".join(random.choice(list("ab Z\n\t'sé1漢.-<|>"), 200)) for _ in range(200)]
    for text in ODD_TEXTS + mixed:
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_other_vocabularies_are_read_too():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = TokenBytes(open(path, encoding="utf-8").read())
    assert tokens.fast is None
    assert np.frombuffer(tokens.of("Two words"), "<u4").tolist() == Tokenizer.from_file(path).encode("Two words", add_special_tokens=False).ids


def test_fullest_combination():
    assert sorted(fullest([(7, 1), (5, 3), (4, 1)], 15)) == [5, 5, 5]
    assert sum(fullest([(9, 2), (6, 2)], 16)) == 15
    assert fullest([], 5) == []


def test_plan_uses_every_piece_once():
    histogram = {10: 3, 7: 5, 3: 9, 1: 2}
    used = defaultdict(int)
    for bin_, times in packing_plan(histogram, 10):
        assert sum(bin_) <= 10
        for length in bin_:
            used[length] += times
    assert used == histogram


def test_documents_are_packed_without_gaps(spark, texts):
    rows = ["word " * n for n in (5, 5, 700, 2047, 2048, 5000)] + [None, ""]
    pieces = packed_documents(texts(*rows), TOKENIZER, sequence=1024).collect()
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 1024
    assert {p.doc_id for p in pieces} == set(range(1, 9))
    empty = next(p for p in pieces if p.doc_id == 7)
    assert (empty.length, empty.ids_crc32) == (1, zlib.crc32(b"\0\0\0\0"))
    assert packed_documents(texts("a").where("false"), TOKENIZER).count() == 0


def test_repeated_pieces_get_places_of_their_own(spark):
    pieces = spark.createDataFrame([(1, 0, 6)] * 4, "doc_id long, piece int, length long")
    assert pack(pieces, 12).select("sequence_id", "offset").distinct().count() == 4
