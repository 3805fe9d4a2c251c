"""Operators where one word, id or text dominates, and where columns have names of their own. All rows are made up."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

import corpus_pipeline
from tidelake.llm import chat, decontamination, near_duplicates, packing, quality, secrets, token_files
from tidelake.llm.tokens import LONGEST_KEPT, TokenEncoder, tokenizer_path

SAID = "conv_id long, turn long, role string, text string"


def test_very_long_turns_stay_whole(spark, scratch):
    size = 20_000_001
    frame = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", None)], SAID)
    long = frame.selectExpr("conv_id", "turn", "role", f"if(turn = 1, repeat('x', {size}), text) as text")
    assert chat.write_and_digest(long, f"{scratch}/chat").first().loss_chars == size
    assert chat.write_and_digest(frame.limit(0), f"{scratch}/none").count() == 0


def test_columns_keep_their_values_whatever_their_names(spark, scratch):
    rows = [(1, "one text", "A1", "h"), (2, "another one", "A2", None), (3, "one text", "A3", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, hash string")
    kept = near_duplicates.keep_first(docs, f"{scratch}/a")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:2]


def base_spans(text):
    """The fixed patterns, tried at every place of the text one after the other."""
    name = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", re.I | re.A)
    found = []
    for kind, run, least in (("assign", "[A-Za-z0-9+/_.=-]+", 8), ("access", "[A-Z0-9]+", 12), ("hex", "[0-9a-f]+", 32)):
        at = 0
        while at < len(text):
            head = name.match(text, at) if kind == "assign" else re.compile("AKIA" if kind == "access" else "").match(text, at)
            tail = head and re.compile(run).match(text, head.end())
            if tail and len(tail[0]) >= least:
                found.append((at, ["assign", "access", "hex"].index(kind), f"{kind}:{at}:{tail.end()}"))
            at = tail.end() if tail else at + 1
    return [span for *_, span in sorted(found)]


def test_secret_patterns_equal_a_plain_search(spark, scratch):
    rng = random.Random(8)
    parts = ["token", "Pass", "word", "api_key", "APIKEY", "ſecret", "=", ": ", '"', "'", " ", "\n", "AKIA", "A1B2C3D4", "deadbeef01", "0" * 30, "é", "a/b-c.d", "x@y.z", "12345678"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in secrets.scanned_documents(spark, scratch).collect():
        want = base_spans(texts[row.doc_id] if row.doc_id is not None else "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")]
        assert [x for x in row.spans.split(",") if x and not x.startswith("likely")] == want


def test_secrets_without_names_are_found(spark, scratch):
    rng = random.Random(4)
    words = "the river rose over night and left boats on both banks".split()

    def text(inside):
        return f"{' '.join(rng.choices(words, k=9))} {inside} {' '.join(rng.choices(words, k=9))}"

    def key(letters, size):
        return "".join(rng.choices(letters, k=size))

    named = [text(f"{rng.choice(['token = ', 'password: '])}{key('0123456789abcdef', 24)}") for _ in range(200)]
    others = [text(rng.choice([key(string.digits, 16), f"{rng.choice(words)}.{rng.choice(words)}.{rng.randrange(99)}@mail.example"])) for _ in range(200)]
    _, net = secrets.train_on_documents(spark.createDataFrame(list(enumerate(named + others)), "doc_id long, text string"), f"{scratch}/a")
    keys = [key(string.ascii_letters + string.digits, rng.randint(18, 40)) for _ in range(300)]
    plain = [f"//www.{rng.choice(words)}.example/{rng.choice(words)}-{rng.randrange(99)}/{rng.choice(words)}.html" for _ in range(150)] + [key(string.digits, 18) for _ in range(150)]
    docs = spark.createDataFrame([(i, text(x)) for i, x in enumerate(keys + plain)], "doc_id long, text string")
    gone = {r.doc_id for r in secrets.redact(docs, net).collect() if "[secret]" in r.text}
    assert len([i for i in gone if i < 300]) > 0.9 * 300 and len([i for i in gone if i >= 300]) < 0.05 * 300


def test_a_long_log_is_searched_once():
    text = "\n".join(f"token=abcdefgh{i} AKIA{i:016d} request-{i:08d}/done" for i in range(30_000))
    kinds = [k for k, *_ in secrets.find_spans(text)]
    assert {k: kinds.count(k) for k in set(kinds)} == {"assign": 30_000, "access": 30_000, "likely": 30_000}


def test_a_few_hundred_labels_allow_cutoffs(spark):
    kind = f"lang string, measures struct<{quality.MEASURES.replace(' long', ':long')}>"
    clean, symbols = (100, 500, 0, 0, 0, 9), (100, 500, 50, 0, 0, 9)
    rows = [("en", clean)] * 360 + [("de", clean)] * 300 + [("fr", clean)] * 900 + [("fr", symbols)] * 40
    found = {r.lang: r.cutoffs["symbols_a_word"] for r in quality.safe_cutoffs(spark.createDataFrame(rows, kind), confidence=0.91).collect()}
    # 0.99 ** 360 is below 0.09 / 3, 0.99 ** 300 isn't; the third language has good documents with many symbols.
    assert found == {"en": 0.1, "fr": 1.0}


def test_an_item_of_equal_words_is_looked_up_once(spark, scratch):
    words = [b"0"] * 400
    index = decontamination.rarest_words([words], {b"0": 1})
    assert index == {b"0": [(0, 0)]}
    docs = spark.createDataFrame([(1, "0 " * 5000), (2, "a" + " 0" * 9 + " b"), (3, "a" + " 0" * 10 + " b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", "0 " * 400)], "item_id string, text string")
    found = decontamination.mark_contamination(docs, benchmark, f"{scratch}/a", ["doc_id"])
    assert {r.doc_id: len(r.found.hits) for r in found.collect()} == {1: 5000, 2: 0, 3: 10}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0), f"{scratch}/b").count() == 3


def test_pieces_without_ids_are_spread_over_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.range(600).selectExpr("cast(null as long) as doc_id", "concat('a ', id) as text")
    packed = packing.pack_documents(docs, f"{scratch}/a", window=64)
    sizes = [r["count"] for r in packed.selectExpr("shiftright(sequence_id, 32) as part").groupBy("part").count().collect()]
    assert sum(sizes) == 600 and len(sizes) == 6 and max(sizes) < 200


def test_stretches_of_ids_join_to_all_documents(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c"), (2, "some words of a long text, " * 60_000), (None, None), (3, "end")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/a")
    encoder = TokenEncoder(tokenizer_path())
    whole = np.concatenate([encoder.encode(r.text) for r in docs.orderBy(docs.doc_id.asc_nulls_first()).collect()])
    found = sorted(token_files.read_ids(spark, f"{scratch}/a").collect())
    ids = [np.frombuffer(r.ids, "<u4") for r in found]
    assert len(ids) > 3 and [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert (np.concatenate(ids) == whole).all()
    assert token_files.read_ids(spark, f"{scratch}/a").where("start < 0").count() == 0
    token_files.write_token_files(docs.limit(0), f"{scratch}/b")
    assert token_files.read_ids(spark, f"{scratch}/b").count() == 0


def test_damage_within_a_stretch_is_noticed():
    ids = np.random.default_rng(2).zipf(1.3, 300_000).clip(0, 999).astype("<u4")
    coder = token_files.BlockCoder(token_files.quantise(np.bincount(ids, minlength=1000)))
    block = bytearray(coder.encode(ids, [7], [len(ids)]))
    read = lambda at, size: bytes(block[at : at + size])
    assert (np.concatenate([coder.decode_stretch(read, len(block), i) for i in range(3)]) == ids).all()
    block[-2000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        coder.decode_stretch(read, len(block), 2)
    assert (coder.decode_stretch(read, len(block), 0) == ids[: token_files.CHECKPOINT * token_files.LANES]).all()


def test_long_words_are_not_remembered():
    encoder = TokenEncoder(tokenizer_path())
    texts = ["中文" * 400 + str(i) for i in range(5)] + ["ab " * 9]
    assert all(len(encoder.encode(t)) > 1 for t in texts)
    assert max(map(len, encoder._ids)) <= LONGEST_KEPT


@pytest.fixture()
def corpus(spark, scratch):
    """Good documents, poor ones, copies, benchmark passages and a secret, and the folder with all tables."""
    rng = random.Random(2)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=20))
    odd = [texts[0], texts[0], None, "", "too short", texts[1] + " " + passage, texts[2][:200] + " token = " + "0f" * 20 + " " + texts[3][:100]]
    rows = [(i, t, "en", "web", len(t or ""), "extra") for i, t in enumerate(texts + odd)] + [(None, texts[5] + " and more words of its own", None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return texts, scratch


def test_pipeline_stages_take_effect(spark, corpus):
    texts, folder = corpus
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
        assert docs.columns == start.columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: left.get(i) for i in range(60)} == dict(enumerate(texts))
    assert set(left) - set(range(60)) <= {66, None} and "[secret]" in left[66] and "0f0f" not in left[66]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
