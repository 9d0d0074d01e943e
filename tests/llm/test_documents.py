"""Text operators against plain Python on small tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from polycast.llm import exact, language, mixing, near, packing, sharding, substrings, tokens
from polycast.llm.words import WordTable

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, size long, copies string"
LONG = " ".join(f"w{i * i % 9973}" for i in range(6000))
BASE = " ".join(f"base{i}" for i in range(60))
PASSAGE = "This sentence is made up for the test and is repeated in several of its texts, word for word, to be found. "


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, copies, near copies, shared passages, a very long text, a hot source."""
    texts = [None, "", "  ", "one", "one", "a  b\tc", "a b c", LONG, LONG, BASE, BASE + " more", BASE.replace("base7 ", "changed "),
             "x" + PASSAGE + "y", PASSAGE * 3, "Überall und nirgends. " + PASSAGE, "1234 !!", "ab" * 150, "ONE two", "one Two"]
    made = [(i, t, ("en", "de", None)[i % 3], ("hot", None, "b")[0 if i % 4 else i % 3], i, "clash") for i, t in enumerate(texts)]
    return made + [(40 + i, f"filler number {i} of the hot source", "en", "hot", 0, "clash") for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + [rows[7], rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows):
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    sizes = Counter([*texts.values(), texts[7], texts[9]])
    for trie_bytes in (exact.TRIE_BYTES, 2_000):
        got = exact.mark_copies(docs, trie_bytes).collect()
        assert len(got) == len(rows) + 2
        for r in got:
            text = texts[r.doc_id]
            assert r.keep_id == min(i for i, t in texts.items() if t == text) and r.group_size == sizes[text]
            assert r.kept == (r.keep_id == r.doc_id) and r.digest == hashlib.sha256(text.encode()).hexdigest()
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({min(i for i, t in texts.items() if t == x) for x in texts.values()})


def test_trie_spills_and_still_finds_every_copy():
    random = np.random.default_rng(1)
    texts = [bytes(random.integers(97, 99, random.integers(0, 12), np.uint8)) * 20 for _ in range(3000)]
    trie, numbers = exact.PatriciaTrie(most=5_000), []
    for i, text in enumerate(texts):
        numbers.append(trie.add(text, i))
    assert -1 in numbers
    trie.finish(numbers.__setitem__)
    assert len(set(zip(texts, numbers))) == len(set(texts)) == len(set(numbers))


def near_groups(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies(docs, rows, width):
    got = near.group_near(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(rows, width, 80)
    assert len(got) == len(rows) + 2 and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_in_a_crowded_region(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = []
    for i in range(150):
        words = [f"v{k}" for k in range(80)]
        for k in random.integers(0, 80, random.integers(0, 7)):
            words[k] = f"u{random.integers(1 << 30)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near, "BLOCK", 40)
    got = near.group_near(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(rows, 4, 80)


def test_every_link_within_a_large_crowd_counts(spark, monkeypatch):
    """Texts that share half their words by design and have few or no close relatives, in one region of over 1,024."""
    random = np.random.default_rng(8)
    base = [f"b{i}" for i in range(60)]
    rows = []
    for i in range(1300):
        own = [f"t{i if i % 4 else i // 12}x{k}" for k in range(20)]
        if i % 4 == 0:
            own[int(random.integers(0, 20))] = f"edit{i}"
        rows.append((i, " ".join(base + own)))
    monkeypatch.setattr(near, "BLOCK", 300)
    got = near.group_near(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in (text.split() for _, text in rows)]
    number = {s: n for n, s in enumerate(set().union(*sets))}
    held = np.zeros((len(rows), len(number)), np.float32)
    for i, own in enumerate(sets):
        held[i, [number[s] for s in own]] = 1
    shared, sizes = held @ held.T, held.sum(axis=1)
    linked = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    lead = np.arange(len(rows))
    while (lower := np.where(linked, lead, len(rows)).min(axis=1)).tolist() != lead.tolist():
        lead = lower
    assert 900 < len(set(lead.tolist())) < 1290
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(lead.tolist()))


def test_near_copies_in_regions_cut_at_greater_depth(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = []
    for i in range(60):
        words = [f"v{k}" for k in range(80)]
        for k in random.integers(0, 80, random.integers(0, 7)):
            words[k] = f"u{random.integers(1 << 30)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near, "CROWD", 8)
    monkeypatch.setattr(near, "HELD", 20)
    got = near.group_near(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(rows, 4, 80)


def test_signatures_hardly_ever_rule_out_a_pair_that_is_similar_enough():
    share = near.PERCENT / 100
    least = near.least_agreement(share)
    missed = sum(math.comb(near.HASHES, k) * share**k * (1 - share) ** (near.HASHES - k) for k in range(near.HASHES) if k / near.HASHES < least)
    assert missed < 1e-7


def cleaned(rows, length):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - length + 1):
            if body[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(body[k : k + length])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[i] = (len(body), int(gone.sum()), spans, np.frombuffer(body, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("shard_bytes", [substrings.SHARD_BYTES, 400])
def test_repeated_passages(docs, rows, shard_bytes):
    got = substrings.remove_repeats(docs, shard_bytes=shard_bytes).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == cleaned(rows, 100)


def test_repeated_passages_across_shards(spark):
    random = np.random.default_rng(5)
    line = "a line of middling length that very many texts have, "
    rows = [(i, "".join(chr(c) for c in random.integers(97, 123, 70)) + line + ("common ending " * 8 if i % 3 else str(i) * 60)) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = substrings.remove_repeats(frame, shard_bytes=600).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == cleaned(rows, 100)


def test_a_very_common_line_is_spread_over_tasks(spark):
    line = "a line of middling length that very many texts have, "
    rows = [(i, hashlib.sha512(b"%d" % i).hexdigest() + line + hashlib.sha512(b"-%d" % i).hexdigest()) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("text"))
    held = substrings.shared_stretches(frame, frame, 100, 1000).groupBy("anchor").agg(F.sum(F.length("stretch")).alias("size"))
    sizes = [r["size"] for r in held.collect()]
    assert len(sizes) > 60 and max(sizes) <= 1000


def test_packing_is_a_round_trip_with_little_padding(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path).toPandas()
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and set(own.doc_tokens) == {len(ids)}
    by_place = pieces.sort_values(["sequence_id", "offset"])
    lengths = by_place.groupby("sequence_id").length
    assert (lengths.cumsum() - by_place.length == by_place.offset).all()
    total = lengths.sum()
    padded = np.where((total & (total - 1)) == 0, total, packing.CAPACITY)
    assert total.max() <= packing.CAPACITY and padded.sum() <= 1.02 * total.sum()


def test_words_that_share_their_letters_are_encoded_once(monkeypatch):
    import tokenizers

    path, given = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), []

    class Watched:
        def __init__(self, tokenizer):
            self.__dict__["own"] = tokenizer

        from_file = classmethod(lambda cls, path: cls(tokenizers_type.from_file(path)))

        def __getattr__(self, name):
            return getattr(self.own, name)

        def __setattr__(self, name, value):
            setattr(self.own, name, value)

        def encode_batch_fast(self, texts, **options):
            given.extend(w for t in texts for w in t.split())
            return self.own.encode_batch_fast(texts, **options)

    tokenizers_type = tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    text = "river River river, River. \u00c9t\u00e9 \u00e9t\u00e9, (river) flows."
    ids = np.frombuffer(b"".join(packing._word_ids.__wrapped__(path)(text.encode().split())), "<u4").tolist()
    assert given.count("river") == given.count("\u00e9t\u00e9") == 1
    assert ids == tokenizers_type.from_file(path).encode(text, add_special_tokens=False).ids


def test_plain_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    text = "Ας ΑΣ. İstanbul K 가 don't it's, a.b, x). é Å 中文, ½. ..., ., . ªb <|endoftext|>x Now, then."
    ids = np.frombuffer(b"".join(packing._word_ids(path)(text.encode().split())), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_sharding_is_even_and_gapless(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(
        F.concat(F.lit("text "), F.col("id").cast("string"))).alias("text"))
    for frame, spread in ((many, 1.01), (docs, None)):
        got = sharding.shard(frame, shards=4).toPandas()
        assert len(got) == frame.count()
        assert all(sorted(g.place) == list(range(len(g))) for _, g in got.groupby("shard"))
        if spread:
            sizes = got.groupby("shard")["size"].sum()
            assert sizes.max() <= spread * sizes.mean()


def test_rebalancing_moves_few_slots(spark):
    parts = [sharding.Part(s, 0, 1, 100 + s % 7, 1) for s in range(400)]
    first = sharding.slot_map(spark, parts, 4)
    grown = [p._replace(size=p.size * (3 if p.slot < 40 else 1)) for p in parts]
    second = sharding.slot_map(spark, grown, 4, previous=first)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (first, second))
    assert {r.version for r in second.collect()} == {2}
    sizes = Counter()
    for p in grown:
        sizes[after[p.slot]] += p.size
    assert max(sizes.values()) <= 1.01 * sum(sizes.values()) / 4
    assert sum(before[s] != after[s] for s in before) <= 40


def test_mixing_meets_its_targets(spark, docs):
    rows = [(i, "word " * (1 + i * 7919 % 50), ("a", "b", "c", None)[i % 4]) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.repeats(frame).toPandas()
    assert plan.equals(mixing.repeats(frame).toPandas()) and plan.copies.max() <= 3
    plan["taken"], total = plan["size"] * plan.copies, plan["size"].sum()
    plan["source"] = [dict((r[0], r[2]) for r in rows)[i] or "none" for i in plan.doc_id]
    by_source = plan.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target.sum() == pytest.approx(total)
    assert by_source.target["a"] == pytest.approx(total * 5 / 13)
    assert (by_source.taken / by_source.target - 1).abs().max() < 0.01
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.repeats(docs).agg(F.sum("copies")).first()[0]


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 40)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 120
    assert got["b"] == pytest.approx(1400 * 2 / 3) and got["c"] == pytest.approx(1400 / 3)


def test_language_of_unseen_texts(spark):
    stems = {"xx": "tion ing the and of", "yy": "keit ung der und sch", "zz": "eaux ment les que oi"}
    random = np.random.default_rng(9)
    rows = [(i, " ".join("".join(random.choice(stems[k].split(), 2)) for _ in range(12)), k) for i in range(300) for k in [sorted(stems)[i % 3]]]
    rows += [(900, None, "xx"), (901, "", "yy"), (902, "12 !? 34", "zz"), (903, "tionthe " * 30_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    got = {r.row.doc_id: r for r in language.predict(frame).collect()}
    held_out = [i for i, _, _ in rows[:300] if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(got) == 304 and sum(got[i].lang_pred == rows[i][2] for i in held_out) >= 0.97 * len(held_out)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 3 + ["xx"]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language.keep_known_languages(frame)
    assert kept.columns == frame.columns and {900, 901, 902}.isdisjoint(r.doc_id for r in kept.collect())


def test_word_score_sums_all_segmentations():
    pieces = language.Pieces(os.path.join(TOKENIZERS, language.VOCABULARY_FILE))
    probabilities = np.random.default_rng(2).random((len(pieces), 2)) / 50
    number = {int(h): i for i, h in enumerate(pieces.hashes)}

    def total(word: bytes, k: int) -> float:
        found = [(word[:n], word[n:]) for n in range(1, min(len(word), language.PIECE_BYTES) + 1)]
        rows = [(number.get(int(pieces._hash(a))), b) for a, b in found]
        return sum(probabilities[i, k] * total(b, k) for i, b in rows if i is not None) if word else 1.0

    words = [b" the", b" tion", "été".encode(), b"x"]
    got = language.word_scores(pieces, probabilities, words)
    assert np.allclose(got, np.log([[total(w, k) for k in (0, 1)] for w in words]))


def test_a_trie_starts_afresh_within_a_run_of_words():
    scores = tokens.piece_scores(os.path.join(TOKENIZERS, tokens.VOCABULARY_FILE))
    words = [f"{i}-{'longword' * (i % 5)}".encode() for i in range(500)]
    small = tokens.UnigramTrie(scores, max_nodes=100)
    assert (small(words) == tokens.UnigramTrie(scores)(words)).all()
    assert len(small.best) <= 100 + 1 + max(map(len, words)) + 1


def test_token_counts(docs, rows):
    path = os.path.join(TOKENIZERS, tokens.VOCABULARY_FILE)
    scores = tokens.piece_scores(path)

    def best(word: bytes) -> tuple[float, int]:
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            table.append(max(((table[b][0] + scores[word[b:end]], table[b][1] + 1) for b in range(end) if word[b:end] in scores),
                             key=lambda x: x[0]))
        return table[-1]

    got = {r.doc_id: r for r in tokens.count_tokens(docs, path).collect()}
    for doc_id, text, *_ in rows:
        own = [best(b" " + w) for w in (text or "").encode().split()]
        assert (got[doc_id].words, got[doc_id].tokens) == (len(own), sum(n for _, n in own))
        assert got[doc_id].log_probability == pytest.approx(sum(s for s, _ in own))


def test_long_pieces_are_one_token(spark):
    path = os.path.join(TOKENIZERS, tokens.VOCABULARY_FILE)
    scores = tokens.piece_scores(path)
    texts = ["responsibilities", "misunderstanding", "telecommunications", "-" * 64]
    got = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    assert {r.doc_id: (r.tokens, r.log_probability) for r in got} == {i: (1, scores[b" " + t.encode()]) for i, t in enumerate(texts)}


def test_word_table_forgets_but_never_errs():
    table = WordTable(lambda words: np.array([len(w) for w in words], np.int64), limit=5)
    for k in range(30):
        words = [b"x" * (1 + (k * j) % 17) for j in range(9)]
        assert table(words).tolist() == [len(w) for w in words]
    assert table([]).tolist() == []


def test_empty_tables(empty):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    results = [exact.mark_copies(empty), exact.drop_copies(empty), near.group_near(empty), near.drop_near(empty), substrings.remove_repeats(empty),
               packing.pack(empty, path), sharding.shard(empty), mixing.repeats(empty), mixing.mix(empty), language.predict(empty),
               tokens.count_tokens(empty, os.path.join(TOKENIZERS, tokens.VOCABULARY_FILE))]
    assert [r.count() for r in results] == [0] * len(results)
