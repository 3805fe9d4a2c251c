"""Find and redact secrets: fixed patterns, and a small network for what they miss.

Patterns find assignments to names like ``token``, access keys and long hex strings. Every
other long token with a digit in it is a candidate, and a character convolutional network
(numpy) judges it by its characters and those around it. The network is trained on labelled
findings, all of them: tasks each learn from their part, and their networks are averaged after
every pass. A held-out third calibrates its scores and sets the threshold that still finds the
wanted share of secrets.
"""

from __future__ import annotations

import copy
import hashlib
import pickle
import random
import re
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.texts import with_text_column
from tidelake.session import read_table, work_dir

#: Names and patterns of the fixed kinds, in the order in which spans are listed. The last group is the secret.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
OTHER = re.compile(r"[A-Za-z0-9+/_.=@-]{16,}")
KINDS = ("assign", "access", "hex", "likely")
SPAN = "struct<kind:string,start:int,end:int,around:binary>"

#: Characters before a secret, of it and after it that the network sees at once, and the step to its next view of a longer one.
BEFORE, INSIDE, AFTER, STEP = 24, 40, 8, 20
SEEN = BEFORE + INSIDE + AFTER
MARKED = bytes(b | 128 for b in range(256))
#: Characters of which keys and passwords are made.
ALPHABETS = [string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"]
#: Labelled findings that a task learns from, unless so many tasks don't suffice for all.
PART, PARTS = 20_000, 256


def around(text: str, start: int, end: int, name: int | None = None) -> bytes:
    """The characters of and next to a candidate as bytes; those of the candidate are above 127.

    What stands between ``name`` and ``start``, such as the name of a secret, is left out, and then a
    quotation mark after the candidate is too.
    """
    name = start if name is None else name
    after = end + (name < start and text[end : end + 1] in ("'", '"'))

    def plain(part: str) -> bytes:
        return part.encode("ascii", "replace")

    inside = plain(text[start:end]).translate(MARKED)
    return plain(text[max(0, name - BEFORE) : name]).rjust(BEFORE, b"\0") + inside.ljust(INSIDE, b"\0") + plain(text[after : after + AFTER]).ljust(AFTER, b"\0")


def views(found: bytes) -> list[bytes]:
    """What the network sees of a candidate: overlapping parts that cover all of it, one if it is short."""
    last = len(found) - SEEN
    return [found[at : at + SEEN] for at in (*range(0, last, STEP), last)]


def find_spans(text: str | None) -> list[tuple[str, int, int, bytes]]:
    """Pattern spans and other candidates (``likely``) that overlap none, in the order of listing."""
    text = text or ""
    low, found = text.lower(), []
    if any(name in low for name in ("passw", "secret", "token", "api")):
        found += [("assign", m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    words = [w for w in text.split() if len(w) >= 16]
    if any(len(w) >= 32 for w in words):
        found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if not all(map(str.isalpha, words)):
        taken, at, reach, others = sorted((a, b) for _, a, b, _ in found), 0, 0, []
        for m in OTHER.finditer(text):
            while at < len(taken) and taken[at][0] < m.end():
                at, reach = at + 1, max(reach, taken[at][1])
            if reach <= m.start() and any("0" <= c <= "9" for c in m[0]):
                others.append(("likely", m.start(), m.end(), m.start()))
        found += others
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    spans, named = [], (0, 0)
    for kind, start, end, value in found:
        if kind == "assign":
            named = start, end
        spans.append((kind, start, end, around(text, value, end, named[0] if start < named[1] else start)))
    return spans


def with_spans(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``spans``, all candidates of ``text``; null has none.

    No documents give no rows.
    """
    names = ("kind", "start", "end", "around")
    return with_text_column(docs, keep, "spans", f"array<{SPAN}>", lambda: lambda texts: [[dict(zip(names, x)) for x in find_spans(t)] for t in texts])


@dataclass
class SecretNetwork:
    """One convolution over characters, the maximum of each filter, and a logistic unit."""

    filters: np.ndarray  # (width, 256, filters): what each character adds at each place
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    threshold: float = 1.0

    def _maxima(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        places = rows.shape[1] - width + 1
        total = sum(self.filters[k][rows[:, k : k + places]] for k in range(width)) + self.bias
        return np.maximum(total.max(1), 0), total.argmax(1)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._maxima(rows[at : at + 512].astype(np.int64))[0] @ self.weights for at in range(0, len(rows), 512)]) if len(rows) else np.zeros(0)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated chance that each row of characters is a secret."""
        return self.chance(self.raw(rows))

    def chance(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(score * self.slope + self.offset, -30, 30)))

    def learn(self, rows: np.ndarray, secret: np.ndarray, turn: int, rng: np.random.Generator) -> None:
        """One pass over all rows; later turns take smaller steps."""
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            self.step(rows[part], secret[part], 0.5 / (1 + turn / 4))

    def calibrate(self, score: np.ndarray, secret: np.ndarray, count: np.ndarray, recall: float) -> None:
        """Fit the chance to held-out scores, each met ``count`` times, and find ``recall`` of their secrets."""
        slope, offset, share = 1.0, self.offset, count / max(1, count.sum())
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(score * slope + offset, -30, 30))) - secret) * share
            slope, offset = slope - 0.05 * (error * score).sum(), offset - 0.05 * error.sum()
        self.slope, self.offset = float(slope), float(offset)
        good, times = self.chance(score[secret == 1]), count[secret == 1]
        order = np.argsort(good)
        upto = np.cumsum(times[order])
        self.threshold = float(good[order][np.searchsorted(upto, int((1 - recall) * upto[-1]), "right")]) if len(good) else 1.0

    def step(self, rows: np.ndarray, secret: np.ndarray, rate: float) -> None:
        most, where = self._maxima(rows)
        error = (1 / (1 + np.exp(-np.clip(most @ self.weights + self.offset, -30, 30))) - secret) / len(rows)
        back = error[:, None] * self.weights * (most > 0)
        self.weights -= rate * most.T @ error
        self.offset -= rate * error.sum()
        self.bias -= rate * back.sum(0)
        each = np.arange(back.shape[1])
        for k in range(len(self.filters)):
            np.subtract.at(self.filters[k], (np.take_along_axis(rows, where + k, 1), each[None, :]), rate * back)


def as_rows(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1)


def new_network(rng: np.random.Generator, filters: int = 24, width: int = 4) -> SecretNetwork:
    return SecretNetwork(rng.normal(0, 0.1, (width, 256, filters)), np.zeros(filters), rng.normal(0, 0.3, filters))


def prepared(findings: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Findings of ``SEEN`` characters as rows in the order of their hashes, their classes, and which third is held out."""
    findings = sorted(findings, key=lambda x: (hashlib.md5(x[0]).digest(), x[1]))
    return as_rows([x for x, _ in findings]).astype(np.int64), np.array([y for _, y in findings], float), np.arange(len(findings)) % 3 == 0


def train(findings: list[tuple[bytes, int]], recall: float = 0.98, rounds: int = 12) -> SecretNetwork | None:
    """A network from a list of labelled findings (characters, 1 if secret); null if a class has under 20.

    Two thirds train it. On the others its score is calibrated and the threshold is set to the
    highest one that finds ``recall`` of the secrets. The same findings give the same network.
    """
    findings = [(view, y) for x, y in findings for view in views(x)]
    if min(sum(y == kind for _, y in findings) for kind in (0, 1)) < 20:
        return None
    rows, secret, held = prepared(findings)
    rng = np.random.default_rng(7)
    net = new_network(rng)
    for turn in range(rounds):
        net.learn(rows[~held], secret[~held], turn, rng)
    net.calibrate(net.raw(rows[held]), secret[held], np.ones(held.sum()), recall)
    return net


def in_doubt(found: pd.Series) -> pd.Series:
    """Whether a candidate mixes letters and digits and nothing else, as keys and passwords do."""
    inside = found.map(lambda x: bytes(b & 127 for b in x if b > 127))
    return inside.map(lambda x: x.isalnum() and not x.isdigit() and not x.isalpha())


def pattern_labels(spanned: DataFrame) -> DataFrame:
    """Labelled findings from documents alone: what a pattern matches is a secret, other candidates aren't.

    The network sees secrets without the names that gave them away, so that it learns their form.
    Other candidates of that form may be secrets as well and are left out.
    """
    each = spanned.select(F.explode("spans").alias("x")).select("x.around", (F.col("x.kind") != "likely").cast("int").alias("secret"))
    return each.where((F.col("secret") == 1) | ~F.pandas_udf(in_doubt, "boolean")("around"))


def all_views(labelled: DataFrame) -> DataFrame:
    """All distinct ``views`` of labelled findings (around, secret)."""
    last = F.length("around") - SEEN
    places = F.array_union(F.sequence(F.lit(0), last, F.lit(STEP)), F.array(last))
    return labelled.select(F.explode(F.transform(places, lambda i: F.substr("around", i + 1, F.lit(SEEN)))).alias("around"), "secret").distinct()


def train_on(labelled: DataFrame, plant: bool = False, recall: float = 0.98, rounds: int = 12) -> SecretNetwork | None:
    """The same as ``train``, on all labelled findings (around, secret) of a table and, to ``plant``, made-up ones beside each.

    Only networks and counts of scores, in steps of a hundredth, leave the tasks.
    """
    spark, folder = labelled.sparkSession, work_dir(labelled.sparkSession, "findings")
    all_views(labelled).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = dict(found.groupBy("secret").count().collect())
    total = sum(counts.values())
    if min(counts.get(kind, 0) + plant * total for kind in (0, 1)) < 20:
        return None
    parts = min(PARTS, total // PART + 1)

    def listed(frame):
        return list(zip(map(bytes, frame["around"]), frame["secret"].tolist()))

    def with_planted(frame):
        own, part = sorted(listed(frame)), int(frame["part"].iloc[0])
        return pd.DataFrame([(part, x, y) for x, y in own + (planted(own, part) if plant else [])], columns=["part", "around", "secret"])

    dealt = found.select(F.pmod(F.xxhash64("around"), F.lit(parts)).cast("int").alias("part"), "around", "secret")
    dealt.groupBy("part").applyInPandas(with_planted, "part int, around binary, secret int").write.parquet(f"{folder}/all")
    taught, net = spark.read.parquet(f"{folder}/all").groupBy("part"), new_network(np.random.default_rng(7))

    def one_pass(net, turn):
        def learn(frame):
            rows, secret, held = prepared(listed(frame))
            own = copy.deepcopy(net)
            own.learn(rows[~held], secret[~held], turn, np.random.default_rng([7, turn]))
            return pd.DataFrame({"part": frame["part"].iloc[:1], "size": [int((~held).sum())], "net": [pickle.dumps(own)]})

        return learn

    for turn in range(rounds):
        learnt = sorted(taught.applyInPandas(one_pass(net, turn), "part int, size long, net binary").collect())
        nets, sizes = [pickle.loads(x.net) for x in learnt], [x.size for x in learnt]
        net = SecretNetwork(*(np.average([getattr(x, name) for x in nets], 0, sizes) for name in ("filters", "bias", "weights", "offset")))

    def score(frame):
        rows, secret, held = prepared(listed(frame))
        return pd.DataFrame({"score": np.floor(net.raw(rows[held]).clip(-100, 100) * 100).astype(int), "secret": secret[held].astype(int)})

    scores = sorted(taught.applyInPandas(score, "score int, secret int").groupBy("score", "secret").count().collect())
    at, secret, count = np.array(scores, float).reshape(-1, 3).T
    net.calibrate(at / 100, secret, count, recall)
    return net


def planted(found: list[tuple[bytes, int]], seed: int = 0) -> list[tuple[bytes, int]]:
    """Made-up findings in the places of ``found`` ones: random keys, and words joined as in addresses and file names.

    The words are those next to the findings. They teach the network forms that a corpus holds too
    seldom to learn from.
    """
    rng, made = random.Random(7 + seed), []
    words = [w.decode() for x, _ in found for w in re.findall(rb"[A-Za-z]{2,}", x[:BEFORE])[1:]] or ["text"]
    for place, _ in found:
        key = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(16, INSIDE)))
        joint = rng.choice("/-_.")
        parts = [rng.choice([*rng.choices(words, k=3), str(rng.randrange(3000))]) for _ in range(rng.randint(3, 7))]
        name = rng.choice(["", "", "//www.", "//"]) + rng.choice([joint, "/"]).join([joint.join(parts), str(rng.randrange(100))]) + rng.choice(["", "", ".html", ".txt", "/"])
        for value, secret in ((key, 1), (name[:INSIDE], 0)):
            made.append((place[:BEFORE] + value.encode().translate(MARKED).ljust(INSIDE, b"\0") + place[-AFTER:], secret))
    return made


def accept(spans: list, net: SecretNetwork | None) -> list:
    """Pattern spans, and of the other candidates those of which the network takes any view for a secret."""
    asked, score = [x for x in spans if x["kind"] == "likely"], {}
    if asked and net:
        seen = [views(bytes(x["around"])) for x in asked]
        each = net.probability(as_rows(list(chain.from_iterable(seen))))
        score = dict(zip(map(id, asked), np.maximum.reduceat(each, np.cumsum([0, *map(len, seen[:-1])]))))
    return [x for x in spans if x["kind"] != "likely" or score.get(id(x), 0) >= (net.threshold if net else 1)]


def train_on_documents(docs: DataFrame, folder: str) -> tuple[DataFrame, SecretNetwork | None]:
    """All documents' spans (kept in ``folder`` with doc_id), and a network trained on them."""
    with_spans(docs, "doc_id").write.parquet(folder)
    spanned = docs.sparkSession.read.parquet(folder)
    return spanned, train_on(pattern_labels(spanned), plant=True)


def redact(docs: DataFrame, net: SecretNetwork | None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced; other columns stay, ``n_chars`` is counted anew.

    An assignment keeps its name and loses its value. Texts without secrets, null among them,
    stay as they are, and so does an empty table.
    """

    def prepare():
        def clean(text):
            spans = accept([dict(kind=k, start=a, end=b, around=c) for k, a, b, c in find_spans(text)], net)
            out, at = [], 0
            for x in spans:
                start = ASSIGN.match(text, x["start"]).start(1) if x["kind"] == "assign" else x["start"]
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, x["end"])
            return "".join([*out, text[at:]]) if spans else text

        return lambda texts: list(map(clean, texts))

    cleaned = with_text_column(docs, docs.columns, "text", "string", prepare)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cleaned.select(*docs.columns)


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    spanned, net = train_on_documents(read_table(spark, tables_dir, "documents"), work_dir(spark, "secrets"))

    def prepare():
        def report(rows):
            out = []
            for spans in rows:
                shown = [(x["kind"], f"{x['kind']}:{x['start']}:{x['end']}") for x in accept(spans, net)]
                kinds, fixed = [k for k, _ in shown], ",".join(s for k, s in shown if k != "likely")
                out.append({**{f"n_{k}": kinds.count(k) for k in KINDS[:3]}, "base_sha256": hashlib.sha256(fixed.encode()).hexdigest(), "spans": ",".join(s for _, s in shown)})
            return out

        return report

    kind = "struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string>"
    return with_text_column(spanned, ["doc_id"], "found", kind, prepare, "spans").select("doc_id", "found.*")
