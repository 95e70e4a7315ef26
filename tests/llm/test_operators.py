"""Each operator against a brute-force version, an exact round trip or held-out labels, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingkit.llm import exact, language, likelihood, mixing, neardup, packing, quality, rules, sequences, tokens, toxicity
from listingkit.llm.common import remainder
from listingkit.plans.storage import new_location

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string, n_tokens string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _word(rng, letters="abcdefghij"):
    return "".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))


def _rows():
    """Made-up texts: copies, near copies, odd white space, empty, NULL and very long ones, one row twice."""
    rng = random.Random(1)
    base = [" ".join(_word(rng) for _ in range(rng.choice([3, 40, 120, 400]))) for _ in range(60)]
    texts = base + [base[3], base[4].replace(" ", "\n", 2), base[5] + "  ", base[1].upper()]
    texts += [b.replace(" ", " extra ", 1) for b in base[10:30]]
    texts += ["", None, " \n\t", "été ñandú 漢字 x", "one", " ".join(_word(rng) for _ in range(30_000)), "a" * 200_000]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "B", None][i % 4], "x", None, "7") for i, t in enumerate(texts)]
    return rows + [rows[7]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(text):
    encoder = tokens.Encoder(tokens.default_tokenizer())
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]


def test_exact_duplicates(documents, nothing, rows):
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    want = sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g
    )
    assert sorted(map(tuple, exact.exact_duplicates(documents).collect())) == want
    left = exact.without_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact.exact_duplicates(nothing).count() == exact.without_exact_duplicates(nothing).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets = {i: _shingles(text) for i, text, *_ in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("node_sets", [2000, 2])
def test_near_duplicates(documents, nothing, rows, monkeypatch, node_sets):
    # Tiny nodes make every group of copies branch and end in blocks.
    monkeypatch.setattr(neardup, "NODE_SETS", node_sets)
    monkeypatch.setattr(neardup, "MOST_LEVELS", 2 if node_sets == 2 else neardup.MOST_LEVELS)
    found = neardup.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == _components(rows)
    if node_sets > 2:
        assert neardup.near_duplicates(nothing).count() == 0


def test_lone_pairs_of_long_documents_meet(spark, monkeypatch):
    # Made-up texts: each has one partner, just above the threshold, and the two exceed what one task may hold.
    monkeypatch.setattr(neardup, "NODE_SHINGLES", 100)
    rows = []
    for i in range(150):
        shared = [f"{i}-{k}" for k in range(185)]
        rows += [(2 * i + side, " ".join(shared + [f"{i}-{side}-{k}" for k in range(29)])) for side in (0, 1)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 300 and all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_sequences_round_trip(spark, documents, nothing, rows):
    folder = new_location(spark, "sequences")
    sequences.write_sequences(documents, folder, tokens.default_tokenizer(), length=64)
    want, start = [], 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(_ids(text), "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, sequences.read_documents(spark, folder).collect())) == want
    name = spark.read.parquet(f"{folder}/manifest").orderBy("file").first().file
    batch = sequences.open_sequences(f"{folder}/{name}.arrow").get_batch(0)
    assert batch["ids"][0].as_py() == [x for r in sorted(rows, key=lambda r: r[0])[:30] for x in _ids(r[1])][:64]
    empty = new_location(spark, "sequences")
    sequences.write_sequences(nothing, empty, tokens.default_tokenizer())
    assert sequences.read_documents(spark, empty).count() == 0


def test_encoding_by_stretches_equals_encoding_whole():
    encoder = tokens.Encoder(tokens.default_tokenizer())
    texts = ["a  b", " a\n b ", "don't  stop", "x  y z", "tab\t end", "　 a", "a \x1c b", "<|endoftext|> a", "", " "]
    for text in texts:
        assert np.frombuffer(encoder.encode(text.encode()), tokens.ID_TYPE).tolist() == _ids(text)[:-1]


def test_packing(documents, nothing, rows):
    pieces = packing.pack_documents(documents, tokens.default_tokenizer(), 128).collect()
    assert packing.pack_documents(nothing, tokens.default_tokenizer(), 128).count() == 0
    want = Counter()
    for i, text, *_ in rows:
        ids = np.array(_ids(text), "<u4")
        edges = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        want.update((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter(tuple(p)[:5] for p in pieces) == want
    used: dict[int, list] = {}
    for p in pieces:
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in used.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 128
    assert len(used) <= 1.02 * sum(p.length for p in pieces) / 128 + 2


def test_plan_holds_every_length():
    rng = random.Random(2)
    histogram = {n: rng.randint(1, 500) for n in rng.sample(range(1, 101), 60)}
    held = Counter()
    for pattern, times in packing.plan_sequences(histogram, 100):
        assert sum(pattern) <= 100 and times > 0
        for n in pattern:
            held[n] += times
    assert held == histogram


def test_mixing(documents, nothing, rows):
    sizes = documents.select("doc_id", "source", mixing.word_count().alias("size"))
    plan = mixing.plan_mix(sizes)
    words: Counter = Counter()
    for _, text, _, source, *_ in rows:
        words[source] += len((text or "").encode().split())
    weight = dict(zip(["B", "a", "b", None], [5, 2, 1, 5]))  # code-point order, NULL last
    held: dict = {}
    while True:
        level = (sum(words.values()) - sum(held.values())) / sum(w for s, w in weight.items() if s not in held)
        above = {s: 3.0 * words[s] for s in words if s not in held and weight[s] * level > 3 * words[s]}
        if not above:
            break
        held |= above
    want = {s: held.get(s, weight[s] * level) for s in words}
    assert {r.source: r.target for r in plan.collect()} == pytest.approx(want)
    taken = mixing.with_repeats(sizes, plan).select("doc_id", "d.source", "size", F.expr("size * __repeats").alias("taken"))
    first = sorted(map(tuple, taken.collect()), key=str)
    assert first == sorted(map(tuple, taken.collect()), key=str)
    assert all(t <= 3 * size for *_, size, t in first)
    assert mixing.plan_mix(nothing.select("doc_id", "source", mixing.word_count().alias("size"))).count() == 0


def test_long_documents_are_passed_over(spark):
    # Made-up sizes: each source has one document as long as a third of the others together, up to nearly all of them.
    rng = random.Random(9)
    rows = [(1000 * s + i, f"s{s}", rng.randint(5, 40)) for s in range(9) for i in range(300)]
    rows += [(1000 * s + 900, f"s{s}", 2000 + 500 * s) for s in range(9)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sizes)
    taken = mixing.with_repeats(sizes, plan).groupBy("d.source", "target").agg(F.sum(F.expr("size * __repeats")).alias("taken"))
    found = taken.collect()
    assert len(found) == 9 and all(abs(r.taken - r.target) <= 40 for r in found)


def test_rule_counts(documents):
    text = "a b c\na b c\n \nd # é |\n漢 a b c"
    assert rules.text_counts(text.encode()) == (14, 14, 2, 1, 9)
    assert rules.text_counts(b"") == (0, 0, 0, 0, 0)
    assert rules.text_counts(b"x x x x") == (4, 4, 0, 0, 4)
    assert rules.text_counts(b"x x x") == (3, 3, 0, 0, 0)


def _labelled(spark):
    """Made-up documents: half of them shout or insult, with ids on both sides of the split."""
    rng = random.Random(4)
    bad = [" ".join(_word(rng).upper() + "!!" if rng.random() < 0.9 else "scumbag" for _ in range(80)) for _ in range(150)]
    good = [" ".join(_word(rng) for _ in range(80)) for _ in range(150)]
    texts = [t for pair in zip(bad, good) for t in pair]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(300)] + [(900, 1, None)], "doc_id long, quality int, toxic int")
    return documents, labels


def _tables(spark, tmp_path, documents, labels):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("scores", "label", "predicted"),
    [
        (quality.quality_scores, "quality", "predicted"),
        (toxicity.toxicity_scores, "toxic", "predicted"),
        (rules.quality_rules, "quality", "cast(kept as int)"),
    ],
)
def test_classifiers_on_held_out_documents(spark, tmp_path, scores, label, predicted):
    documents, labels = _labelled(spark)
    found = scores(spark, _tables(spark, tmp_path / "all", documents, labels)).cache()
    assert found.count() == 302 and found.where("score is null or score < 0 or score > 1").count() == 0
    tested = found.join(labels.where(remainder("doc_id", 5) == 0).where(f"{label} is not null and doc_id < 300"), "doc_id")
    right = tested.select(F.avg((F.expr(predicted) == F.col(label)).cast("int"))).first()[0]
    assert right >= 0.95
    # Without labels every text gets the same score; without documents there is none.
    alike = scores(spark, _tables(spark, tmp_path / "unlabelled", documents, labels.limit(0)))
    assert alike.select("score").distinct().count() == 1
    assert scores(spark, _tables(spark, tmp_path / "empty", documents.limit(0), labels)).count() == 0


def test_toxic_phrases_of_ordinary_words(spark):
    # Made-up texts: all have the same words equally often, and only toxic ones always have w0 right before w1.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        parts = [f"w{rng.randint(2, 60)}" for _ in range(60)] + (["w0 w1"] * 4 if i % 2 else ["w0", "w1"] * 4)
        rng.shuffle(parts)
        rows.append((i, " ".join(parts), i % 2))
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(documents.where("doc_id < 400").select("text", "label"))
    found = toxicity.score_toxicity(documents.where("doc_id >= 400"), model)
    assert found.select(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0] >= 0.95


def test_language(spark, nothing):
    rng = random.Random(5)
    letters = {"en": "etaoinshr", "de": "enisratüß", "fr": "esaitnéèç"}
    rows = [(i, " ".join(_word(rng, letters[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(letters) * 60)]
    rows += [(500, None, "en"), (501, "12 _ !", "de"), (502, "²", None), (503, "漢字", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(documents, remainder("doc_id", 4) != 2)
    found = {r.doc_id: r for r in language.detect_language(documents, model).collect()}
    tested = [i for i, _, _ in rows[:180] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([found[i].lang_pred == rows[i][2] for i in tested]) > 0.95
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3 and found[503].lang_pred in letters
    unlearned = language.learn_languages(nothing, F.lit(True))
    assert {r.lang_pred for r in language.detect_language(documents, unlearned).collect()} == {"und"}


def test_every_term_counts_and_unseen_words_back_off(spark):
    rows = [(i, "the of the of", "en") for i in range(40)] + [(50, "été forêt été forêt the unique", "fr")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(documents, F.lit(True))
    assert model.languages == ["en", "fr"]
    words = Counter(w for _, text, _ in rows for w in text.split())
    assert model.find([f"={w}" for w in words])[1].all()

    def log_shares(terms_of, term):
        """ln of the term's share in each language, half a count added to every term."""
        counts = {lang: Counter(t for _, text, own in rows if own == lang for w in text.split() for t in terms_of(w)) for lang in ("en", "fr")}
        kinds = len(counts["en"] | counts["fr"])
        return [math.log((c[term] + 0.5) / (c.total() + 0.5 * kinds)) for c in counts.values()]

    def grams(n):
        return lambda w: [f"<{w}>"[i : i + n] for i in range(len(w) + 3 - n)]

    scores = model.words(["the", "unique", "thé", "foret", "zzz"])
    assert scores[0] == pytest.approx(log_shares(lambda w: [w], "the"), rel=1e-5)
    assert scores[1] == pytest.approx(log_shares(lambda w: [w], "unique"), rel=1e-5)
    # "thé" shares no four letters with a known word, but the three of "<th"; "foret" shares "<for".
    assert scores[2] == pytest.approx(log_shares(grams(3), "<th"), rel=1e-5)
    assert scores[3] == pytest.approx(log_shares(grams(4), "<for"), rel=1e-5)
    assert scores[4].tolist() == [0.0, 0.0]


def test_likelihood(documents, nothing, rows):
    learn = remainder("doc_id", 5) != 1
    found = likelihood.score_likelihood(documents, learn).collect()
    assert len(found) == len(rows)
    tokens_of = {i: (text or "").encode().lower().split() + [b""] for i, text, *_ in rows}
    counts: Counter = Counter()
    for i, *_ in rows:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(tokens_of[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        words = tokens_of[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert likelihood.score_likelihood(nothing, learn).count() == 0


def test_forward_recursion_sums_over_all_paths():
    from itertools import product

    from listingkit.llm import hmm

    rng = np.random.default_rng(6)
    start, moves, emits = rng.random(2), rng.random((2, 2)), rng.random((3, 2))
    model = hmm.Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    for sequence in ([0], [2, 1, 0, 0], [1, 1, 2, 0, 2, 1]):
        total = 0.0
        for path in product(range(2), repeat=len(sequence)):
            p = model.start[path[0]] * model.emits[sequence[0], path[0]]
            for a, b, seen in zip(path, path[1:], sequence[1:]):
                p *= model.moves[a, b] * model.emits[seen, b]
            total += p
        assert hmm.log_likelihoods(model, [np.array(sequence, "<u2")])[0] == pytest.approx(math.log(total))
