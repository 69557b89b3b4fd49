"""The whole pipeline over a few made-up documents."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, the_row int, print string"


def sentence(rng) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 9))) for _ in range(12)).capitalize() + "."


def packed_texts(spark, folder, rows) -> dict[int, str]:
    """Texts put together again from the packed pieces; ends of sequences are checked on the way."""
    path = f"{folder}/documents.parquet"
    spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in rows], SCHEMA).write.parquet(path)
    lib = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids: dict[int, list[int]] = {}
    for p in sorted(corpus_pipeline.run(spark, str(folder)).collect(), key=lambda p: (p.doc_id, p.start)):
        assert p.offset + p.length <= 1024
        ids.setdefault(p.doc_id, []).extend(int.from_bytes(p.ids[i : i + 4], "little") for i in range(0, len(p.ids), 4))
    assert all(i[-1] == 0 for i in ids.values())
    return {d: lib.decode(i[:-1]) for d, i in ids.items()}


def test_pipeline_keeps_clean_texts_and_mends_the_rest(spark, tmp_path):
    rng = random.Random(8)
    texts = ["\n".join(sentence(rng) for _ in range(rng.randrange(12, 30))) for _ in range(60)]
    shared = " ".join(sentence(rng) for _ in range(6))
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    rows[10] = (10, texts[10] + "\n" + shared, "en", "web")
    rows[11] = (11, texts[11] + "\n" + shared + "\n" + sentence(rng), "en", "web")
    rows[12] = (12, texts[12] + "\nWrite to someone@example.com please.", "en", "web")
    rows += [(100, texts[5], "en", "web"), (101, "too short", "en", "web"), (102, None, None, None), (103, "spam " * 400, "en", "web")]
    got = packed_texts(spark, tmp_path, rows)
    assert set(got) == set(range(60))
    clean = set(range(60)) - {11, 12}
    assert {i for i in clean if got[i] == rows[i][1]} == clean
    assert shared not in got[11] and got[11].startswith(texts[11])
    assert "someone@example.com" not in got[12]


def test_pipeline_without_documents(spark, tmp_path):
    assert packed_texts(spark, tmp_path, []) == {}
