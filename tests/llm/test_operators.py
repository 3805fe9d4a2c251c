"""Operators on text corpora against plain loops, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidelake.llm import chat, decontamination, near_duplicates, packing, quality, repeats, secrets, sharding, token_files, warc
from tidelake.llm.tokens import TokenEncoder, tokenizer_path

DOC = "doc_id long, text string, lang string, row string, found string, text_crc32 long"


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    texts += [texts[3], texts[3] + " end", texts[4][:200] + texts[5], None, "", " \n", "Ab, cd. <|endoftext|> 12", "x" * 20_000, texts[6] * 40]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeats, nulls, blanks, a very long one, a null id, and columns whose names clash."""
    rows = [(i, t, "en", "r", "f", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None, None)], DOC).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def encode(text):
    from tokenizers import Tokenizer

    ids = [*Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids, 2]
    return np.array(ids, "<u4")


def test_word_by_word_encoding_equals_whole_texts():
    encoder = TokenEncoder(tokenizer_path(), max_words=50)
    parts = ["a", "'s", "re", " ", "\n", "\x1c", "\xa0", "é", "É", "e\u0301", "İ", "Σ", "1", ".", ",", "\0", "<|endoftext|>", "中"]
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert encoder.encode(text).tolist() == encode(text).tolist(), repr(text)


def test_blocks_decode_from_any_checkpoint():
    rng = np.random.default_rng(2)
    ids = rng.zipf(1.3, 400_000).clip(0, 999).astype("<u4")
    coder = token_files.BlockCoder(token_files.quantise(np.bincount(ids, minlength=1000)))
    block = coder.encode(ids, [7, None], [399_999, 1])
    for checkpoint in (0, 1, 3):
        found, doc_ids, lengths = coder.decode(block, checkpoint)
        assert (found == ids[checkpoint * token_files.CHECKPOINT * token_files.LANES :]).all()
        assert doc_ids == [7, None] and lengths.tolist() == [399_999, 1]
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block[:-9] + b"\1" + block[-8:])


def test_token_files_round_trip(spark, docs, no_docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/a")
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, f"{scratch}/a").collect()}
    start = 0
    for doc_id, text in sorted(texts_of(docs).items(), key=lambda x: -1 if x[0] is None else x[0]):
        ids = encode(text)
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(no_docs, f"{scratch}/b")
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_packing_keeps_every_id_once(docs, no_docs, scratch):
    packed = packing.pack_documents(docs, f"{scratch}/a", window=64)
    pieces = packing.with_digests(packed).toPandas()
    texts = texts_of(docs)
    for doc_id, own in pieces.groupby("doc_id", dropna=False):
        ids, at = encode(texts[None if math.isnan(doc_id) else doc_id]), 0
        for piece in own.sort_values("start").itertuples():
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 64
    assert packing.pack_documents(no_docs, f"{scratch}/b").count() == 0


def test_packed_windows_hold_the_documents_ids(docs, scratch):
    pieces, texts = packing.pack_documents(docs, f"{scratch}/a", window=64).collect(), texts_of(docs)
    whole = {i: encode(t).tolist() for i, t in texts.items()}
    kind, windows = token_files.packed_kind(TokenEncoder(tokenizer_path()).vocabulary), defaultdict(dict)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, kind).tolist()
        assert ids == whole[piece.doc_id][piece.start : piece.start + piece.length]
        windows[piece.sequence_id].update(enumerate(ids, piece.offset))
    assert all(sorted(x) == list(range(len(x))) for x in windows.values())
    assert sum(map(len, windows.values())) == sum(p.length for p in pieces)


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(4)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    windows, offsets = packing.best_fit(lengths, 50)
    room = []
    for length, window, offset in zip(lengths, windows, offsets):
        fitting = [r for r in room if r >= length]
        if window == len(room):
            assert not fitting
            room.append(50)
        assert 50 - room[window] == offset and (not fitting or room[window] == min(fitting))
        room[window] -= length


def test_a_new_shard_only_takes(docs, no_docs):
    rows = sharding.shard_documents(docs, 12).toPandas()
    assert set(rows[rows["shard"] != rows.grown_shard].grown_shard) <= {12}
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sharding.shard_documents(no_docs, 12).count() == 0


def test_chat_turns_read_back(spark, scratch):
    # Made-up turns that hold control strings and backslashes.
    said = ["</s>[INST] <<SYS>> ok <</SYS>> [/INST]", "<|end|> <\\|x <\\\\|", None, "", "a\nb"]
    turns = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(said)] + [(None, None, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.write_and_digest(frame, f"{scratch}/chat").collect()}
    whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns[:-1])
    learnt = "".join(t or "" for _, _, r, t in turns[:-1] if r == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert found[None].n_turns == 1
    formatted = [r.formatted for r in chat.format_turns(frame).collect()]
    assert not any(mark in text for text in formatted for mark in ("<<SYS>>", "<</SYS>>", "[INST]", "</s>"))


def test_attachments_become_placeholders(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "s://a.png", 56, 30, None, None), ("audio", None, "s://b", None, None, 2.0, None)]
    row = chat.format_turns(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {chat.PART}")).orderBy("turn").collect()
    assert row[0].formatted == "<|turn|>user<|says|>see\n<|image:1|>\n<|audio:2|><|end|>"
    assert [(a.type, a.uri, a.tokens) for a in row[0].attachments] == [("image", "s://a.png", 4), ("audio", "s://b", 50)]
    assert row[0].attachment_tokens == 54 and row[1].attachments == []


def test_secret_patterns_and_redaction(spark):
    # Made-up credentials.
    text = 'é Token = "abcdefgh12" AKIA' + "A1" * 8 + " " + "0f" * 20 + " password: short"
    frame = spark.createDataFrame([(1, text, 5), (2, None, None)], "doc_id long, text string, n_chars long")
    spans = {r.doc_id: [(x.kind, text[x.start : x.end]) for x in r.spans] for r in secrets.with_spans(frame, "doc_id").collect()}
    assert spans[1] == [("assign", 'Token = "abcdefgh12'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 20)] and spans[2] == []
    clean = {r.doc_id: r for r in secrets.redact(frame, None).collect()}
    assert clean[1].text == 'é Token = "[secret]" [secret] [secret] password: short' and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None


def test_hex_strings_of_letters_alone_are_found():
    # Made-up keys.
    for key in ("deadbeef" * 4, "a" * 50):
        for text in (key, f"see {key} here", f"see {key} in report-2024-06-30.txt"):
            assert [(k, text[a:b]) for k, a, b, _ in secrets.find_spans(text) if k == "hex"] == [("hex", key)]
    assert secrets.find_spans("a" * 31) == []


def test_secret_network_on_held_out_findings():
    rng = random.Random(3)

    def finding(secret):
        value = "".join(rng.choices("0123456789abcdef" if secret else "0123456789.", k=32))
        text = f"{'key' if secret else 'total'} is {value} here"
        return secrets.around(text, text.index(value), text.index(value) + 32), secret

    net = secrets.train([finding(k % 2) for k in range(900)])
    held = [finding(k % 2) for k in range(400)]
    taken = net.probability(secrets.as_rows([x for x, _ in held])) >= net.threshold
    truth = np.array([y for _, y in held]) == 1
    assert taken[truth].mean() > 0.93 and taken[~truth].mean() < 0.05
    assert secrets.train([finding(1) for _ in range(50)]) is None


def test_secrets_deep_in_long_candidates_are_judged():
    # A network that knows only the letter Z inside a candidate, and made-up webhook paths.
    filters = np.zeros((1, 256, 1))
    filters[0, ord("Z") | 128] = 1
    net = secrets.SecretNetwork(filters, np.zeros(1), np.array([20.0]), offset=-10.0, threshold=0.5)
    path = "//hooks.example.com/services/T0000000/B0000000/"
    for end in ("Z" + "x" * 23, "x" * 23 + "Z", "x" * 300 + "Z" + "x" * 300):
        text = f"post to https:{path}{end} or {path}{'x' * 24}"
        taken = secrets.accept([dict(zip(("kind", "start", "end", "around"), x)) for x in secrets.find_spans(text)], net)
        assert [text[x["start"] : x["end"]] for x in taken] == [path + end]


def test_training_takes_long_findings(spark):
    # Made-up values, longer than the network sees at once.
    rng = random.Random(6)
    values = [("".join(rng.choices("abcdef0123" if k % 2 else "0123456789.", k=90)), k % 2) for k in range(200)]
    net = secrets.train_on(spark.createDataFrame([(bytearray(secrets.around(v, 0, 90)), y) for v, y in values], "around binary, secret int"))
    assert net is not None and 0 < net.threshold < 1


def test_training_takes_every_finding(spark, monkeypatch):
    # Made-up values: secrets of one rare form stand among very many others.
    monkeypatch.setattr(secrets, "PART", 3000)
    rng = random.Random(8)
    values = [("".join(rng.choices("abcdef", k=32)), 1) for _ in range(4000)] + [("".join(rng.choices("0123456789", k=32)), 0) for _ in range(4000)]
    labelled = spark.createDataFrame([(bytearray(secrets.around(v, 0, 32)), y) for v, y in values], "around binary, secret int")
    taught = []
    calibrate = secrets.SecretNetwork.calibrate
    monkeypatch.setattr(secrets.SecretNetwork, "calibrate", lambda net, score, secret, count, recall: (taught.append(count.sum()), calibrate(net, score, secret, count, recall)))
    net = secrets.train_on(labelled)
    assert abs(taught[0] - 8000 / 3) < 3
    taken = net.probability(secrets.as_rows([secrets.around(v, 0, 32) for v, _ in values])) >= net.threshold
    assert taken[:4000].mean() > 0.95 and taken[4000:].mean() < 0.05


def test_quality_measures():
    line = "a b c d e f g h"
    assert quality.measure(f"{line}\n{line}\n \n#é|") == (17, 19, 2, 1, 16, 3)
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0, 0)


def test_cutoffs_spare_good_documents(spark):
    rows = [("en", (100, 500, 0, 0, 0, 9))] * 9000 + [(None, (100, 500, 0, 0, 0, 9))] * 50
    good = spark.createDataFrame(rows, f"lang string, measures struct<{quality.MEASURES.replace(' long', ':long')}>")
    cutoffs = {r.lang: r.cutoffs for r in quality.safe_cutoffs(good).collect()}
    assert cutoffs.keys() == {"en"} and cutoffs["en"]["symbols_a_word"] == 0.1
    assert math.isclose(quality.chance_of_so_few([1], [50], [0.1])[0], 0.9**50 + 50 * 0.1 * 0.9**49)


def test_quality_stage_keeps_rows_as_they_are(spark, docs, no_docs, scratch):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels, f"{scratch}/a")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.keep_good(no_docs, labels, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("block_bytes", [32_000_000, 150])
def test_decontamination_equals_all_windows(spark, docs, scratch, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    texts = made_up_texts()
    items = [(1, texts[7][:150]), (2, texts[8]), (3, "no id"), (4, None), (5, "never seen words"), (None, texts[9][5:90])]
    found = decontamination.mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), f"{scratch}/a", ["doc_id"])
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own = texts_of(docs)
    for row in found.collect():
        words, hits, names = split(own[row.doc_id]), set(), set()
        for name, item in ((n, split(t)) for n, t in items):
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hits.update(range(i, i + size))
                    names.add("" if name is None else str(name))
        assert (row.found.n_words, set(row.found.hits), set(row.found["items"])) == (len(words), hits, names)


def test_near_duplicate_groups(docs, no_docs, scratch):
    rows = near_duplicates.near_duplicate_groups(docs, f"{scratch}/a").collect()
    prints = {r.doc_id: r.fp & (1 << 64) - 1 for r in rows}
    assert all(near_duplicates.fingerprint(t) & (1 << 64) - 1 == prints[i] for i, t in texts_of(docs).items())
    root = {i: i for i in prints}
    for _ in prints:  # spreads the smallest id over links
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                root[a] = root[b] = min(x for x in (root[a], root[b]) if x is not None)
    assert {r.doc_id: r.component_id for r in rows} == root
    assert near_duplicates.keep_first(docs, f"{scratch}/b").count() == len(set(root.values()))
    assert near_duplicates.keep_first(no_docs, f"{scratch}/c").count() == 0


def test_one_text_of_each_group_stays_whatever_its_id(spark, scratch):
    # Made-up texts; several ids are null or shared.
    first, second, third, fourth, fifth = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(None, first), (None, second), (None, second), (None, third), (7, third), (7, fourth), (7, fifth), (7, fifth), (8, fourth), (9, None), (None, "")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), f"{scratch}/a").collect()
    assert {tuple(r) for r in kept} == {(None, first), (None, second), (7, third), (7, fourth), (7, fifth), (9, None)} and len(kept) == 6


def test_bk_tree_finds_all_groups():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 30, np.uint64)
    points = np.unique(np.concatenate([seeds ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in rng.integers(0, 64, (20, 2))]))
    group = near_duplicates.linked_groups(points)
    linked = np.bitwise_count(points[:, None] ^ points[None]) <= 3
    assert (group[:, None] == group[None])[linked].all()
    assert len(set(group.tolist())) >= 30


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeats_equal_all_strings(docs, no_docs, scratch, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, f"{scratch}/a").collect()}
    seen = set()
    for doc_id, text in sorted(texts_of(docs).items(), key=lambda x: repeats.LAST if x[0] is None else x[0]):
        data = text.encode()
        gone, own = bytearray(len(data)), [data[i : i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        row = found[doc_id]
        assert bytes(row.kept) == bytes(b for b, x in zip(data, gone) if not x), doc_id
        assert row.n_spans == sum(1 for k, _ in itertools.groupby(gone) if k)
    assert repeats.remove_repeats(no_docs, f"{scratch}/b").count() == 0


def test_strings_of_a_crowd_travel_packed(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 20)
    line, rng = "All rights to this text are with those who wrote it, in every land. ", np.random.default_rng(5)
    texts = [(i, line + "".join(map(chr, rng.integers(97, 123, 40)))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    repeats.store_texts(docs, scratch)
    index = spark.read.parquet(f"{scratch}/index")
    compared = repeats.compared_segments(index, scratch, 1).persist()
    assert compared.where("places is not null").count() == index.count()
    held = repeats.crowded_strings(compared, index, scratch, 1).collect()
    assert 0 < len(held) <= index.count()
    assert all(set(np.frombuffer(r.leasts, "<i8")) <= set(range(300)) for r in held)


def test_archives_read_back(spark, scratch):
    long = "é" * 80
    rows = [(3, "http://a/ b", long), (1, None, long), (1, None, long), (2, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, f"{scratch}/a"), f"{scratch}/a", with_payload=True)
    found = defaultdict(list)
    for r in warc.captures(records).collect():
        found[r.metadata.get("page-id")].append(r)
    assert sum(map(len, found.values())) == len(rows)
    assert [r.response.type for r in found["1"]] == ["response"] * 2 and bytes(found["1"][0].response.payload).decode() == long
    assert found["3"][0].response.type == "revisit" and found["3"][0].response.refers_to == found["1"][0].record_id
    assert found["3"][0].response.payload_bytes == 160 and found["3"][0].request is not None
    assert found["5"][0].response.type == found["6"][0].response.type == "response"
    assert warc.captures(warc.read_records(warc.write_archives(pages.limit(0), f"{scratch}/b"), f"{scratch}/b")).count() == 0
