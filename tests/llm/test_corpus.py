"""Corpus operators against brute force, round trips and hand-made odd rows; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewise.llm import byte_tokens, near_copies, packing, personal_data, quality_model, quality_rules, repeated_text, sentence_pieces, sharding, vector_search, warc
from pagewise.session import shared_dir

WORDS = "the of and stone river light paper cloud winter garden seven letter music north table window voice hundred".split()
ODD = [None, "", " ", "\n\n", "one", "a b", "tab\tand  two   spaces \n next", "naïve 漢字 😀 text."]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (f"{rng.randrange(999)}" if rng.random() < 0.4 else "") + ("." if rng.random() < 0.12 else "") for _ in range(n))


def docs(spark, texts):
    """Documents with null and repeated ids and columns named like the operators' own."""
    rows = [(i if i != 4 else None, t, "en" if i % 2 else None, "src", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, source string, row long, shard string")


def test_pieces_equal_the_library(spark):
    import sentencepiece

    lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))
    texts = [*ODD, prose(1, 300), "internationalization" * 9, "x" * 3000]
    got = {r.doc_id: r for r in sentence_pieces.encode_texts(docs(spark, texts), "doc_id", "text", sentence_pieces.PieceModel()).collect()}
    for i, t in enumerate(texts):
        if i != 4:
            assert np.frombuffer(got[i].ids, "<u4").tolist() == lib.encode(t or "") and got[i].restored


def test_byte_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    lib = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = byte_tokens.ByteTokenizer()
    for t in [*ODD, prose(2, 200), "a \n b\n  c   d", "<|endoftext|> don't", "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|end"]:
        for _ in range(2):  # the second time from memory
            assert np.frombuffer(own.encode(t), "<u4").tolist() == lib.encode(t or "", add_special_tokens=False).ids


def test_packing_loses_nothing(spark):
    texts = [*ODD, *[prose(i, 40 + 37 * i) for i in range(60)]]
    own = byte_tokens.ByteTokenizer()
    pieces = packing.pack(docs(spark, texts).filter("row <> 4").dropDuplicates(["row"]).coalesce(1), "doc_id", "text", window=128).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(whole.get(p.doc_id, b"")) and p.length * 4 == len(p.ids)
        whole[p.doc_id] = whole.get(p.doc_id, b"") + p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert whole == {i: own.encode(t) + packing.END for i, t in enumerate(texts) if i != 4}
    for spans in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 128
    assert sum(map(len, whole.values())) / 4 > 0.95 * 128 * len(sequences)


def test_best_fit_takes_the_tightest_window():
    lengths = [random.Random(3).randrange(1, 100) for _ in range(400)]
    places, count = packing.best_fit(lengths, 100)
    room: list[int] = []
    for i in sorted(range(400), key=lambda i: (-lengths[i], i)):
        fits = [r for r in room if r >= lengths[i]]
        room.remove(min(fits)) if fits else None
        room.append((min(fits) if fits else 100) - lengths[i])
    assert count == len(room) and len(places) == 400


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(0, 1003, 1, 7).withColumn("slot", F.lit("old"))
    got = sharding.shuffle_into_shards(rows, 10, block_rows=20).collect()
    assert sorted(r.id for r in got) == list(range(1003))
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(10)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {100, 101}
    assert sharding.shuffle_into_shards(rows.limit(0), 10).count() == 0
    large = [sharding._drawn(np.random.default_rng(i), 10**10, 3 * 10**10, 4000) for i in range(200)]
    assert abs(np.mean(large) - 1000) < 10 and 20 < np.std(large) < 35


def test_fingerprints_and_groups_equal_brute_force(spark):
    import xxhash

    base = prose(5, 400).split()
    texts = [*ODD, prose(6, 90)]
    for i in range(60):
        copy = list(base)
        for k in range(i % 9):
            copy[(i * 31 + k * 57) % 400] = f"edit{i}{k}"
        texts.append(" ".join(copy))

    def simple(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simple(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    table = docs(spark, texts)
    got = near_copies.near_copy_groups(table, "doc_id", "text").collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.print % 2**64, r.component_id) for r in got if r.doc_id is not None} == {(i, prints[i], label[i]) for i in range(len(texts)) if i != 4}
    kept = near_copies.drop_near_copies(table, "doc_id", "text")
    assert kept.columns == table.columns
    assert sorted(r.row for r in kept.collect()) == sorted(set(label))
    distinct = spark.createDataFrame([(p - (p >> 63 << 64),) for p in set(prints)], "print long")
    blocks = near_copies.connected_components(distinct.select(F.col("print").alias("id")), near_copies.links(distinct, 3, block=4))
    assert blocks.select("label").distinct().count() == len(set(label))


def test_dropping_near_copies_saves_no_texts(spark):
    texts = [prose(i, 2000) for i in range(40)]
    rows = [(i, t, str(i)) for i, t in enumerate(texts)] + [(7, texts[7], "7"), (90, texts[3], "90"), (None, texts[9], "none")]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, mark string"), "doc_id", "text")
    assert sorted(tuple(r) for r in kept.collect()) == sorted(rows[:40])
    saved = sum(f.stat().st_size for made in set(folder.iterdir()) - before for f in made.rglob("*.parquet"))
    assert saved < sum(map(len, texts)) / 4


def test_repeated_passages(spark):
    passage, licence = prose(7, 80), "Licensed under a made-up licence."
    texts = [*ODD, f"{prose(8, 60)}. {passage}. {prose(9, 60)}.\n{licence}", f"{prose(10, 50)}. {passage}. {prose(11, 50)}.\n{licence}", prose(12, 90)]
    table = docs(spark, texts)
    found = repeated_text.find_repeated_passages(table, "doc_id", "text").collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(9, 8)]
    assert texts[9][found[0].start : found[0].end].strip() in passage + "." and found[0].words > 50
    clean = {r.row: r.text for r in repeated_text.remove_repeated_passages(table, "doc_id", "text").collect()}
    cut = texts[9][: found[0].start] + texts[9][found[0].end :]
    assert clean == {**dict(enumerate(texts)), 9: cut}


def test_passages_without_whole_sentences_equal_brute_force(spark):
    rng = random.Random(4)
    plain = lambda seed, n: prose(seed, n).replace(".", "").split()
    sources = [plain(60 + i, 150) for i in range(6)]
    texts = [" ".join(s) for s in sources]
    for i in range(40):  # pasted after a word, without sentence ends, 20 to 80 words long
        source, start, n = sources[i % 6], rng.randrange(70), 20 + rng.randrange(61)
        texts.append(" ".join(plain(100 + i, 40) + source[start : start + n] + plain(200 + i, 40)).upper())
    texts += [texts[9], "again and " * 60, " ".join([*plain(300, 30), *sources[2][9:60], *sources[2][9:60]])]
    seen: dict[tuple, tuple[int, int]] = {}
    gone = {}
    for i, text in enumerate(texts):
        words = text.lower().split()
        for at in range(len(words) - 24):
            doc, first = seen.setdefault(tuple(words[at : at + 25]), (i, at))
            if (doc, first) != (i, at):
                gone.setdefault(i, set()).update(range(at, at + 25))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in repeated_text.find_repeated_passages(table, "doc_id", "text").collect():
        first = len(texts[r.doc_id][: r.start].split())
        assert r.first_doc_id <= r.doc_id and len(texts[r.doc_id][r.start : r.end].split()) == r.words
        got.setdefault(r.doc_id, set()).update(range(first, first + r.words))
    assert got == gone and len(gone) > 30


def test_personal_data(spark):
    texts = [*ODD, "Mail to ann@mail.example.com, call +1 (377) 555-0271 or 4111 1111 1111 1111.", "Node 10.0.0.256 and 10.0.0.25; token = \"" + "0a1b2c3d4e" * 4 + '"', "9" * 5000 + "@", "a" * 50_000]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs(spark, texts), "doc_id", "text").collect()}
    assert [(k, texts[8][a:b]) for k, a, b in got[8]] == [("email", "ann@mail.example.com"), ("phone", "+1 (377) 555-0271"), ("card", "4111 1111 1111 1111")]
    assert [(k, texts[9][a:b]) for k, a, b in got[9] if k in personal_data.BASE] == [("ip", "10.0.0.25")]
    masked = {r.row: r.text for r in personal_data.mask_personal_data(docs(spark, texts), "doc_id", "text").collect()}
    assert masked[8] == "Mail to <email>, call <phone> or <card>." and masked[0] is None and masked[7] == texts[7]


def test_quality_rules(spark):
    text = "a b c d\nx y\nx y\na b c # $"
    assert quality_rules.count_text(text.encode()) == (13, 13, 2, 1, 6, 0)
    junk = " ".join(w + "###" for w in prose(50, 200).split())
    texts = [*ODD, *[prose(20 + i, 200) for i in range(40)], junk]
    table = docs(spark, texts)
    kept = quality_rules.keep_good(table, "text", "lang", "source")
    assert kept.columns == table.columns and sorted(r.row for r in kept.collect()) == list(range(8, 48))
    assert quality_rules.keep_good(table.limit(0), "text", "lang", "source").count() == 0


def test_small_sources_do_not_set_their_own_limits(spark):
    marked = lambda seed: " ".join(w + "###" for w in prose(seed, 80).split())
    rows = [(i, prose(400 + i, 80), "en", "large") for i in range(100)]
    rows += [(100 + i, marked(500 + i), "en", "all marked") for i in range(100)]  # unusual, but large and even
    rows += [(200 + i, prose(1000 + i, 80), "en", "other") for i in range(400)]
    rows += [(900, marked(900), "en", "single"), (901, marked(901), "xx", None), (902, prose(902, 80), "xx", "pair"), (903, marked(903), "xx", "pair")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(table, "text", "lang", "source").collect()}
    assert kept == {*range(600), 902}


def test_quality_model_ranks_unseen_texts(spark):
    texts = [prose(i, 80) if i % 3 else " ".join(w + "$$" for w in prose(i, 80).split()) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.learn(table, labels, "doc_id", "text", "quality")
    assert all((model.score(texts[i].encode()) > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert 0 <= model.score(None) == model.score(b"") <= 1
    assert quality_model.learn(table, labels.limit(0), "doc_id", "text", "quality").score(b"text") == pytest.approx(0.5)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[7]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in vector_search.nearest(table, table.filter("vec_id % 20 = 0"), "vec_id", "embedding", k=10, block=300).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        hits += len({i for _, i, _ in got[q]} & set(best))
        assert sorted(r for r, _, _ in got[q]) == list(range(1, 11))
        assert all(s == pytest.approx(scores[i]) for _, i, s in got[q])
    assert len(got) == 75 and hits / 750 >= 0.9


def test_archive_round_trip(spark, tmp_path):
    page = "<html>" + "x" * 200
    rows = [(3, "http://a/\n", page), (1, None, page), (2, "u", "short"), (5, "u", "short"), (4, "é", None), (6, "u", page), (6, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archive(pages, "page_id", "url", "html", str(tmp_path / "new"), roll_bytes=300)
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archive(manifest).collect())
    assert [(g[0], g[2], g[3]) for g in got] == [(1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "response", None), (6, "revisit", 1), (6, "revisit", 1)]
    assert [g[1] for g in got] == [206, 5, 206, 0, 5, 206, 206]
    assert {f for f in os.listdir(tmp_path / "new") if not f.endswith(".crc")} == {r.file for r in manifest.collect()}
    assert not [f for f in os.listdir(tmp_path / "new") if re.match(r"\.pages", f)]
