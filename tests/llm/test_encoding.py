"""Token files, byte-level BPE and token counts against the tokenizer libraries."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from sparkfit.llm import bpe, queries, token_counts, token_frames
from sparkfit.session import new_output_dir
from tests.llm.conftest import same_rows

RANKS = queries.tokenizer_file("byte_bpe_50k.tiktoken")


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=bpe.PIECES.pattern, mergeable_ranks=bpe.load_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def whole_text():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_the_library_ids_in_order(spark, tables, read, whole_text):
    found = sorted(queries.token_files(spark, tables).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in found]
    assert keys == sorted(keys)
    expected = [(r["doc_id"], [*whole_text(r["text"]), 0]) for r in read("documents")]
    assert sorted(map(str, ((r.doc_id, r.n_tokens, r.ids_crc32) for r in found))) == sorted(
        str((i, len(ids), zlib.crc32(packed(ids)))) for i, ids in expected)


def test_prefix_encoder_matches_the_library(spark, tables, read, library):
    expected = []
    for r in read("documents"):
        ids = library.encode_ordinary(r["text"] or "")
        expected.append((r["doc_id"], len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((r["text"] or "").encode()).hexdigest()))
    same_rows(queries.encode_and_decode(spark, tables), expected)


def test_every_kind_of_character_splits_as_in_the_library(library):
    encoder, cache = bpe.encoder_for(RANKS)
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    text = "".join(f"a{c}b {c}1{c}\n" for c in characters)
    assert cache.encode([text]) == [packed(library.encode_ordinary(text))]
    assert encoder.encode(text) == library.encode_ordinary(text)


def test_edits_and_appends_equal_encoding_anew():
    encoder, _ = bpe.encoder_for(RANKS)
    rng = random.Random(1)
    bits = ["the", " cat", "'s", " ", "\n", "12", "é", "ing", "!!", " un", "🙂"]
    encoded = bpe.EncodedText(encoder, "the cat")
    for _ in range(300):
        new = "".join(rng.choices(bits, k=rng.randrange(4)))
        if rng.random() < 0.4:
            encoded.append(new)
        else:
            begin = rng.randrange(len(encoded.text) + 1)
            encoded.replace(begin, min(len(encoded.text), begin + rng.randrange(6)), new)
        assert encoded.ids() == encoder.encode(encoded.text)


def test_reader_unpacks_only_wanted_frames_and_checks_them():
    stream = io.BytesIO()
    stream.close = lambda: None
    writer = token_frames.FrameWriter(stream, frame_bytes=400)
    documents = [packed(range(i, i + 30)) for i in range(40)] + [packed(range(1000))]
    for d in documents:
        writer.write(d)
    writer.close()
    data = stream.getvalue()
    reader = token_frames.FrameReader(pa.BufferReader(data))
    assert reader.read(120 * 20, 120) == documents[20] and reader.frames_read == 1
    assert reader.read(120 * 40, 4000) == documents[40]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert whole == b"".join(documents)
    reader = token_frames.FrameReader(pa.BufferReader(data))
    reader.checksums = reader.checksums ^ 1
    with pytest.raises(ValueError, match="checksum"):
        reader.read(0, 4)


def test_stored_tokens_can_be_read_by_document(spark, frame, whole_text):
    folder = new_output_dir(spark, "tokens")
    token_frames.write_tokens(frame(["a b", "c", None]), folder, queries.tokenizer_file("byte_bpe_50k.json"))
    row = token_frames.read_tokens(token_frames.load_index(spark, folder).where("doc_id = 0")).first()
    assert bytes(row.ids) == packed(whole_text("a b"))


def test_ledger_counts_the_corpus(spark, tables, read, whole_text):
    last: dict = {}
    for r in read("documents"):
        if r["doc_id"] is not None:
            last.setdefault(r["doc_id"], set()).add((r["source"] or "", r["lang"] or "", len(whole_text(r["text"]))))
    totals: dict = {}
    for values in last.values():
        source, lang, n = max(values)
        docs, tokens = totals.get((source, lang), (0, 0))
        totals[source, lang] = docs + 1, tokens + n
    batch = ("documents", queries.table(spark, tables, "documents"), None)
    found = {(r.source or "", r.lang or ""): (r.n_docs, r.n_tokens) for r in queries.corpus_token_counts(spark, [batch, batch]).collect()}
    assert found == totals


def test_ledger_takes_revisions_deletions_and_repeated_batches(spark):
    ledger = token_counts.TokenLedger(spark, os.path.join(new_output_dir(spark, "ledger")))
    counted = lambda *rows: spark.createDataFrame(
        [(i, s, "en", v, n) for i, s, v, n in rows], "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    totals = lambda: {(r.source, r.tokenizer): (r.n_docs, r.n_tokens) for r in ledger.totals().collect()}
    assert totals() == {}
    assert ledger.apply("1", counted((1, "a", "v1", 10), (2, "a", "v1", 5), (2, "a", "v1", 5), (None, "a", "v1", 9)))
    assert totals() == {("a", "v1"): (2, 15)}
    assert not ledger.apply("1", counted((3, "a", "v1", 100)))
    assert ledger.apply("2", counted((1, "b", "v1", 7), (1, "b", "v2", 8)))
    assert totals() == {("a", "v1"): (1, 5), ("b", "v1"): (1, 7), ("b", "v2"): (1, 8)}
    gone = spark.createDataFrame([(1,), (99,), (None,)], "doc_id long")
    assert ledger.apply("3", deleted=gone) and ledger.apply("4", deleted=gone)
    assert totals() == {("a", "v1"): (1, 5)}


def test_cached_stretches_keep_the_ids_of_whole_texts():
    """Random texts, made up for the test, of characters at which stretches may or may not be cut."""
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    parts = ["a", "Z", "b", "é", "×", "÷", "ß", "ȿ", "ɐ", "ɏ", "中", "٣", "1", " ", "  ", "\n", "\t", "'s", "'ll", "'", "-", "\0", "🙂",
             "e\u0301", "<|endoftext|>", "internationalisation"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5000)] + ["", "\0", "a\0", "a\0\0"]
    encoder = token_frames.library_encoder(path)
    for _ in range(2):  # the second time from the cache
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
