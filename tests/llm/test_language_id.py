"""Language identification on unseen documents, with odd rows.  All texts are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from huescope.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = {"aa": "lorem ipsum dolor sit amet tempor magna", "bb": "żółty świt brzęk chrząszcz grzmi głośno",
         "cc": "kala talo vesi järvi metsä sauna yö"}


def made(lang, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.sample(w, len(w) - 1)) if rng.random() < 0.3 else w
                    for w in rng.choices(WORDS[lang].split(), k=rng.randint(5, 60))) + rng.choice([".", "! 12"])


def test_unseen_documents_and_odd_rows(spark):
    rows = [(i, made(lang, i), lang, "x") for i, lang in enumerate(random.Random(1).choices(list(WORDS), k=240))]
    long_text = " ".join(made("bb", i) for i in range(4000)) + " " + made("aa", 1)
    odd = [(900, None, "aa", "x"), (901, "", "aa", "x"), (902, "12 + 3 …", "bb", "x"), (903, "z", None, None),
           (904, long_text, None, "x"), (None, made("cc", 5), "cc", "x"), (0, rows[0][1], None, "x")]
    got = language_id.identify(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    found = {r["doc_id"]: r for r in got}
    for i, text, lang, _ in rows:
        assert found[i]["lang_pred"] == lang
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 904, None)] == ["und", "und", "und", "bb", "cc"]
    assert found[903]["lang_pred"] in WORDS


def test_labels_of_held_out_documents_are_never_used(spark):
    rows = [(i, made("aa", i), "aa" if zlib.crc32(str(i).encode()) % 4 != 2 else "secret", "x") for i in range(60)]
    got = language_id.identify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["lang_pred"] for r in got} == {"aa"}


@pytest.mark.parametrize("rows", [[], [(1, "some words", None, "x"), (2, None, "aa", "x")]])
def test_nothing_to_learn_from(spark, rows):
    got = language_id.identify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["lang_pred"], r["score"]) for r in got] == [("und", 0.0)] * len(rows)


def test_kernel_values_equal_shared_grams():
    texts = ["Abc abd", "xyz", "", "abc"]

    def grams(text):
        text = text.lower()
        return {text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    sets = [np.unique(language_id.gram_codes(np.frombuffer(t.encode(), np.uint8))).tolist() for t in texts[:2]]
    columns, landmarks = language_id.landmark_matrix(sets)
    got = language_id.kernel_values(pa.array(texts), columns, landmarks)
    known = grams(texts[0]) | grams(texts[1])
    for i, text in enumerate(texts):
        for j, other in enumerate(texts[:2]):
            mine = grams(text) & known
            want = len(mine & grams(other)) / max(1, (len(mine) * len(grams(other))) ** 0.5)
            assert got[i, j] == pytest.approx(want)
