"""Corpus operators against plain Python, on small invented rows that include odd ones."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agendakit.llm import counts, direct_codes, host_rules, interpolation, merge_dropout, near_vectors, packing, personal_data
from agendakit.llm import sharding, similar_texts, toxic_spans
from agendakit.llm import words as text_words
from agendakit.llm.token_ids import encoder

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, score string, n_words string"


@pytest.fixture(scope="module")
def texts():
    r = np.random.default_rng(5)
    words = ["".join(r.choice(list("abcdefgh"), r.integers(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(r.choice(words, n))
    base = say(120)
    near = base.split()
    near[60] = "changed"
    return [None, "", "  \n\t ", "one", "one", "a b c d", "A B c\x0bd", base, base, " ".join(near), base.upper(),
            say(3000), "x y z w v " * 30, "line one\nline one\n\nline two!", "é  ☃ ▁ <b>#&", say(80), say(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """One row per text, one without a key, one repeated, and columns named like results."""
    rows = [(i, t, None if i == 3 else f"host{i % 3}", "s", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no key here at all now", "host1", None, None), rows[7]], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_host_rules(docs, texts):
    rows = host_rules.judge_documents(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        w = re.findall(WORD, r.text or "")
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if seen[run] > 1 for k in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed) and (r.source is None) == (r.host_rate is None)


def test_host_rates_shrink_small_hosts(spark):
    rows = [("bad", True)] * 40 + [("good", False)] * 40 + [("tiny", True)] + [("fair", i < 5) for i in range(40)]
    rates = {r.host: r.host_rate for r in host_rules.host_rates(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert rates["good"] < rates["fair"] < rates["tiny"] < rates["bad"]


def test_shards(docs, spark):
    placed = sharding.assign_shards(docs, "doc_id", [1.0, 2.0, 1.0]).collect()
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    grown = spark.range(4000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0]).alias("a"),
                                     sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0, 1.0]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in grown)
    assert 0.45 < sum(r.a == 1 for r in grown) / 4000 < 0.55


def test_packing_keeps_every_token_within_limits(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    pieces = packing.pack_examples(docs, path, 1, max_tokens=64, max_segments=4).collect()
    sequences, examples = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        examples.setdefault(p.doc_id, []).append((p.start, p.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and len(parts) <= 4
    library = encoder(path).library
    for i, t in enumerate(texts):
        if i != 7:  # that row stands twice
            whole = b"".join(ids for _, ids in sorted(examples[i]))
            assert np.frombuffer(whole, np.uint32).tolist() == [*library.encode(t or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("tokens", [1, 5, 1500])
def test_packing_leaves_little_room(tokens):
    packer = packing.SequencePacker((2048, 2048, 2048), 0)
    for i in range(9000):
        packer.add(i, tokens, tokens)
    packer.finish()
    sequences = len({p[3] for p in packer.take()})
    assert sequences <= 1 + 1.01 * 9000 * tokens / 2048


def test_packing_limits_loss_tokens():
    packer = packing.SequencePacker((100, 5, 40), 0)
    sizes = [(30 + i % 50, i % 35) for i in range(300)]
    for i, (tokens, loss) in enumerate(sizes):
        packer.add(i, tokens, loss)
    packer.finish()
    held = {}
    for row, start, length, sequence, _ in packer.take():
        tokens, loss = sizes[row]
        held.setdefault(sequence, []).append((length, max(0, start + length - max(start, tokens - loss))))
    assert sum(n for s in held.values() for n, _ in s) == sum(t for t, _ in sizes)
    assert all(sum(n for n, _ in s) <= 100 and sum(k for _, k in s) <= 40 and len(s) <= 5 for s in held.values())


def test_token_files(docs, texts):
    path = vocabulary("byte_bpe_50k.json")
    rows = sorted(direct_codes.read_documents(direct_codes.write_token_files(docs.where("doc_id IS NOT NULL").distinct(), path, 2)).collect())
    library, before = encoder(path).library, 0
    for r, t in zip(rows, texts, strict=True):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (r.start, r.n_tokens, r.ids_crc32, r.first_id) == (before, len(ids), zlib.crc32(ids.tobytes()), ids[0])
        before += len(ids)


def test_token_files_of_many_segments(spark, monkeypatch):
    monkeypatch.setattr(direct_codes, "SEGMENT_TOKENS", 50)
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('word ', int(id % 40)) AS text").coalesce(1)
    files = direct_codes.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 2)
    starts = sorted((r.start, r.n_tokens) for r in direct_codes.read_documents(files).collect())
    assert files.count() > 20 and len(starts) == 300
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:])) and starts[0][0] == 0


def test_any_token_is_read_alone():
    r = np.random.default_rng(2)
    ids = (2 ** r.uniform(0, 32, 3000)).astype(np.uint32)
    levels = direct_codes.split_levels(ids)
    places = r.integers(0, 3000, 500)
    assert (direct_codes.tokens_at(*levels, places) == ids[places]).all()
    assert (direct_codes.all_tokens(*levels[:2]) == ids).all()


def test_similar_texts(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    names = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = {k: new if v == old else v for k, v in names.items()}
    for r in similar_texts.link_similar_texts(docs).collect():
        assert r.component_id == (None if r.doc_id is None else names[r.doc_id])
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_large_keys_beside_a_missing_one(spark):
    keys = [2**60 + k for k in range(20)]
    docs = spark.createDataFrame([(None, "a b"), *((k, f"word{k} and more of it") for k in keys)], "doc_id long, text string").coalesce(1)
    held_out = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in keys} | {None: True}
    assert {r.doc_id: r.held_out for r in interpolation.score_texts(docs).collect()} == held_out
    assert {r.doc_id: r.component_id for r in similar_texts.link_similar_texts(docs).collect()} == {k: k for k in held_out}


def test_word_model(docs, texts, monkeypatch):
    rows = [(r.doc_id, [*words(r.text), None]) for r in docs.select("doc_id", "text").collect()]
    grams = lambda tokens: [("<", "<", *tokens)[i:i + 3] for i in range(len(tokens))]
    single, pair, triple = Counter(), Counter(), Counter()
    for key, tokens in rows:
        if key is not None and zlib.crc32(str(key).encode()) % 10:
            single["<"] += 1
            single.update(tokens)
            pair.update(g[1:] for g in grams(tokens))
            triple.update(g for g in grams(tokens) if g[0] != "<" or g[1] != "<")
    total, kinds = sum(single.values()) - single["<"], len(single) - 1
    weights = np.random.default_rng(4).dirichlet(np.ones(4), 2 * interpolation.BUCKETS)
    learned = []
    monkeypatch.setattr(interpolation, "learn_weights", lambda cells: learned.append(cells) or weights)

    def probability(g):
        longer = pair[g[:2]] if g[1] != "<" else 0
        bucket = interpolation.BUCKETS * (longer > 0) + int(np.log2((longer or single[g[1]]) + 1))
        parts = [triple[g] / longer if longer else 0, pair[g[1:]] / single[g[1]] if single[g[1]] else 0,
                 single[g[2]] / total, 1 / (kinds + 1)]
        return weights[bucket] @ parts

    expected = {(k, len(t)): (sum(np.log10((single[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t),
                              sum(np.log10(probability(g)) for g in grams(t))) for k, t in rows}
    for r in interpolation.score_texts(docs).collect():
        assert r.train_tokens == total
        assert (r.base_score, r.score) == pytest.approx(expected[(r.doc_id, r.n_tokens)])
    assert learned[0]["n"].sum() == total


def test_mixture_weights_are_the_likeliest():
    r = np.random.default_rng(4)
    steps = pd.DataFrame(r.integers(-1, 12, (200, 3)), columns=interpolation.ESTIMATES).assign(bucket=7, n=r.integers(1, 50, 200))
    ratios = np.column_stack([*(np.where(steps[k] < 0, 0, 2.0 ** (steps[k] / interpolation.GRID_STEPS)) for k in interpolation.ESTIMATES),
                              np.ones(200)])
    likelihood = lambda w: (np.log(ratios @ w) * steps["n"]).sum()
    best = likelihood(interpolation.learn_weights(steps)[7])
    assert all(likelihood(w) <= best + 0.01 for w in r.dirichlet(np.ones(4), 5000))


def test_merge_dropout(docs, texts):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    plain, library = merge_dropout.encoder(path, 0.0, 0), sentencepiece.SentencePieceProcessor(model_file=path)
    some = [t for t in texts if t and merge_dropout.SPACE not in t]
    assert [np.frombuffer(i, np.int32).tolist() for i in plain.encode(some, [0] * len(some))] == [library.encode(t) for t in some]
    a, b = (merge_dropout.encode_with_dropout(docs, path, 0.3, seed).collect() for seed in (1, 2))
    assert all(r.restored for r in a + b) and {r.token_ids for r in a} != {r.token_ids for r in b}


def test_merge_dropout_cuts_every_copy_and_every_repeat_anew(spark):
    path = vocabulary("piece_bpe_32k.model")
    copies = spark.createDataFrame([(i, "the committee approved the annual budget") for i in range(200)], "doc_id long, text string")
    rows = merge_dropout.encode_with_dropout(copies, path, 0.3).collect()
    assert all(r.restored for r in rows) and len({r.token_ids for r in rows}) > 100
    one = merge_dropout.encode_with_dropout(copies.limit(1).withColumn("text", F.repeat(F.lit("committee "), 200)), path, 0.3).first()
    ids = np.frombuffer(one.token_ids, np.int32).tolist()
    model = merge_dropout.encoder(path, 0.3, 0)
    cuts = "|".join(model.spelled[i].decode() for i in ids).split("| ")
    assert one.restored and len(set(cuts)) > 10


def test_long_words_are_merged_alike(monkeypatch):
    r = np.random.default_rng(6)
    words = ["".join(r.choice(list("thequickandés☃"), n)) for n in (1, 2, 30, 300, 300, 900)]
    model = merge_dropout.DropoutEncoder(vocabulary("piece_bpe_32k.model"), 0.2, 1)
    keys = np.arange(1, len(words) + 1, dtype=np.uint64)
    merge = lambda: [model._merge([w], k) for w, key in zip(words, keys) for k in (None, np.array([key]))]
    side_by_side = merge()
    monkeypatch.setattr(merge_dropout, "LONG_WORD", 0)
    assert merge() == side_by_side
    long = "".join(r.choice(list("thequickand"), 300_000))
    assert model.decode(model.encode([long], [1])[0]) == long


def test_counts_above_32_bits(spark):
    docs = spark.createDataFrame([(k, "a") for k in range(3)], "doc_id long, text string").repartition(3)
    chunks = counts.gather_chunks(docs, "doc_id", "text")
    items = lambda row: [(np.array([5, 2**63], np.uint64), np.array([3_000_000_000, 1]))]
    answers = counts.exchange_counts(chunks, items, [8])
    show = lambda row, found: pd.DataFrame({"a": [int(found[0][0])], "b": [int(found[0][1])]})
    got = counts.with_counts(chunks, answers, show, 1, "a long, b long").collect()
    n = len(got)
    assert n > 1 and {tuple(r) for r in got} == {(3_000_000_000 * n, n)}


def test_counts_pass_through_groups_of_chunks(spark, monkeypatch):
    r = np.random.default_rng(8)
    docs = spark.createDataFrame([(k, "a") for k in range(40)], "doc_id long, text string").repartition(40)
    chunks = counts.gather_chunks(docs, "doc_id", "text")
    pool = np.sort(r.integers(0, 2**64, 300, dtype=np.uint64))
    held = lambda row: pool[np.random.default_rng(int(row["keys"][0])).random(300) < 0.3]
    items = lambda row: [(held(row), np.full(len(held(row)), 2)), (pool[:1], np.zeros(1, np.int64))]
    expected = Counter(h for c in chunks.select("keys").collect() for h in held(c).tolist())

    def check(row, found):
        right = [2 * expected[h] for h in held(row).tolist()] == found[0].tolist() and found[1].tolist() == [0]
        return pd.DataFrame({"right": [right]})

    monkeypatch.setattr(counts, "CHUNKS_PER_RANGE", 2)
    for fan_out in (1000, 5, 3):
        monkeypatch.setattr(counts, "FAN_OUT", fan_out)
        answers = counts.exchange_counts(chunks, items, [6, 8])
        most = answers.groupBy("chunk", "kind").count().agg(F.max("count")).first()[0]
        assert most <= fan_out
        assert answers.where("kind = 0").agg(F.sum("distinct"), F.sum("total")).first() == (len(expected), 2 * sum(expected.values()))
        got = counts.with_counts(chunks, answers, check, 2, "right boolean").collect()
        assert len(got) == chunks.count() and all(x.right for x in got)


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = np.concatenate([centres[r.integers(0, 40, 300)] + 0.08 * r.normal(size=(300, 16)), r.normal(size=(300, 16))]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(600, rows[0][1], 0), (601, None, 0), (602, [0.0] * 16, 0), (603, [float("nan")] * 16, 0), (604, rows[0][1], None),
           (605, [None] * 16, 1), (606, [1.0, 2.0], 0), (607, [], 0)]
    got = {v.vec_id: v for v in near_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.concatenate([x, x[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([i % 2 for i in range(600)] + [0])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[i].n_links for i in range(601)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(601, 608)) and len(got) == 608


def link_all(spark, x):
    """The links found among vectors of one label, and those of plain comparison."""
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    return {v.vec_id: v for v in got}, unit @ unit.T >= 0.98


def test_no_scattered_pair_is_missed_beside_a_larger_group(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(5200, 16))
    x[5000:5050] = x[:50] + 0.17 * r.normal(size=(50, 16))
    x[5050:] = x[60] + 0.003 * r.normal(size=(150, 16))
    got, linked = link_all(spark, x.astype(np.float32))
    assert [got[i].n_links for i in range(5200)] == (linked.sum(axis=1) - 1).tolist()
    assert linked[:50, 5000:5050].diagonal().sum() > 25
    assert all(got[i].component_id == got[i + 5000].component_id == i for i in range(50) if linked[i, i + 5000])


def test_every_link_of_a_large_near_group_counts(spark):
    r = np.random.default_rng(9)
    got, linked = link_all(spark, (r.normal(size=16) + 0.1 * r.normal(size=(5000, 16))).astype(np.float32))
    assert 0.5 < linked.mean() < 1
    assert [got[i].n_links for i in range(5000)] == (linked.sum(axis=1) - 1).tolist()
    assert sum(v.kept for v in got.values()) == 1 + sum(v.n_links == 0 for v in got.values())


def test_marginals_equal_enumeration():
    r = np.random.default_rng(1)
    logits, trans = r.normal(size=6), r.normal(size=(2, 2))
    ways = np.array([[k >> i & 1 for i in range(6)] for k in range(64)])
    weight = np.exp(ways @ logits + trans[ways[:, :-1], ways[:, 1:]].sum(axis=1))
    begins = np.array([True, False, False, False, False, False])
    assert toxic_spans.marginals(logits, begins, trans) == pytest.approx(weight @ ways / weight.sum())


def test_toxic_texts_of_held_out_keys(spark):
    """The insults are made up for the test."""
    r = np.random.default_rng(4)
    say = lambda n: [str(w) for w in r.choice([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], n)]
    rows, labels = [(900, None), (901, ""), (None, "plain words")], []
    for i in range(400):
        w = say(40)
        if i % 4 == 0:
            w[i % 40] = ["zornikel", "plumpfax", "grubwit"][i % 3]
        rows.append((i, " ".join(w)))
        labels.append((i, int(i % 4 == 0)))
    found = toxic_spans.tag_toxic_spans(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows)
    for d in found:
        toxic = d.doc_id is not None and d.doc_id < 400 and d.doc_id % 4 == 0
        assert d.predicted == int(toxic) and (d.score >= 0.5) == toxic
        assert {d.text[s.begin:s.end] for s in d.spans} <= {"zornikel", "plumpfax", "grubwit"} and bool(d.spans) == toxic


def test_personal_data(spark):
    """All addresses and numbers are made up for the test."""
    text = "é mail a.b@c-d.org, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, call +44 20 7946 0958 or (262) 555-3752."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (None, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, masked=True).collect()}
    kinds = Counter(s.kind for s in found[1].personal)
    assert kinds["email"] == kinds["ip"] == kinds["card"] == 1 and kinds["phone"] >= 1
    assert found[1].text.startswith("é mail <email>, <ip> or 10.0.0.256; card <card>, call <phone>")
    assert (found[2].text, found[3].text, found[None].personal) == (None, "", [])


def test_patterns_equal_a_plain_search():
    """Texts are made of random signs, so that patterns meet, overlap and fail in many ways."""
    r = np.random.default_rng(8)
    digits = lambda value: [int(c) for c in value if c in "0123456789"]
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and personal_data.luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    found = 0
    for signs in ("12.@a-+ ", "0123456789 -+", "1.@b", "25. x"):
        for _ in range(2000):
            text = "".join(r.choice(list(signs), r.integers(0, 60)))
            want = sorted((m.start(), k, m.end()) for k, (p, holds) in enumerate(plain) for m in re.finditer(p, text) if holds(m[0]))
            assert personal_data.pattern_spans(text) == want
            found += len(want)
    assert found > 2000


def test_long_runs_of_digits_and_signs():
    """A search that went back over a run for each of its characters would take hours here."""
    model = personal_data.CharacterTagger()
    for text in ("7" * 1_000_000, "@" * 1_000_000, "a@" * 500_000):
        assert personal_data.add_tagged_spans(model, [text], [personal_data.pattern_spans(text)]) == [[]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert host_rules.judge_documents(none).count() == 0
    assert sharding.assign_shards(none, "doc_id", [1.0]).count() == 0
    assert packing.pack_examples(none, vocabulary("word_bpe_49k.json"), 1).count() == 0
    assert direct_codes.read_documents(direct_codes.write_token_files(none, vocabulary("byte_bpe_50k.json"), 2)).count() == 0
    assert similar_texts.link_similar_texts(none).count() == 0
    assert interpolation.score_texts(none).count() == 0
    assert merge_dropout.encode_with_dropout(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxic_spans.tag_toxic_spans(none, labels).count() == 0
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array(["Alpha beta\ngamma", None, "", "  é" * 5, "alpha" * 9 + " beta", "GAMMA"])
    whole = text_words.word_hashes(*text_words.utf8(texts))
    assert whole[1].tolist() == [0, 3, 3, 3, 8, 10, 11] and whole[0][2] == whole[0][10] and whole[0][1] == whole[0][9]
    for size in (1, 4, 16):
        monkeypatch.setattr(text_words, "BLOCK_BYTES", size)
        cut = text_words.word_hashes(*text_words.utf8(texts))
        assert cut[0].tolist() == whole[0].tolist() and cut[1].tolist() == whole[1].tolist()
