"""The corpus operators against plain versions of them, on small rows made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventmix.llm import archives, byte_encoding, packing, phrase_fingerprints, repeated_passages, simhash, token_counts, toxicity, url_lists
from eventmix.llm.components import connected_components
from eventmix.llm.embedding_groups import near_duplicate_vectors
from eventmix.llm.common import tokenizer_file

DOCS = "doc_id long, text string, n_tokens string, id string, version string"  # the last three clash with the operators' own names
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é ̈ ß 日本語 😀", "it's I'LL <|endoftext|> <s>", "x" * 3000, "ab  " * 200, "1,234\r\n\r\n 5"]


def made_up(n, seed=1):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD_TEXTS, made_up(300), made_up(300), made_up(120, 2) + " " + made_up(80), made_up(90, 3)]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "no id", "x", "y", "z"), (4, "a", "x", "y", "z")]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = [r.text or "" for r in docs.collect()]
    got = token_counts.count_tokens(docs, model).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted((len(t.encode()), len(library.encode(t))) for t in texts)
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_encoding_equals_the_library_and_decodes(docs):
    import tiktoken

    data = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_encoding.read_ranks(data)
    library = tiktoken.Encoding("own", pat_str=byte_encoding.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_encoding.decode_ids(byte_encoding.encode_texts(docs, data), data).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted((r.ids, bytes(r.decoded)) for r in coded) == sorted((library.encode_ordinary(t), t.encode()) for t in texts)


def test_decoding_joins_tokens_of_each_list():
    tokens = pa.array([b"a", b"bc", None, b""], pa.binary())
    ids = pa.array([[1, 0], None, [], [3, 1, 1]], pa.list_(pa.int32()))
    assert byte_encoding.joined(tokens, ids).to_pylist() == [b"bca", None, b"", b"bcbc"]
    assert byte_encoding.joined(tokens, ids[2:]).to_pylist() == [b"", b"bcbc"]
    assert byte_encoding.joined(tokens, ids[:0]).to_pylist() == []
    with pytest.raises(ValueError):
        byte_encoding.joined(tokens, pa.array([[2]], pa.list_(pa.int32())))


def test_perfect_hash_gives_every_key_its_own_place():
    keys = [str(i).encode() for i in range(5000)]
    places = byte_encoding.PerfectHash(keys)
    assert sorted(map(places.place, keys)) == list(range(5000))


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    data = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(data.decode())
    pieces = packing.pack_documents(docs.where("doc_id != 4"), data, size=64).collect()
    by_document, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(by_document.setdefault(p.doc_id, []))
        by_document[p.doc_id] += np.frombuffer(p.tokens, "<u4").tolist()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id != 4").collect()}
    assert by_document == {i: library.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}
    assert max(by_sequence.values()) <= 64


def test_best_cuts_are_as_cheap_as_any():
    rng = np.random.default_rng(1)
    places = np.concatenate([[0], np.cumsum(rng.integers(1, 8, 60))])
    penalties = rng.integers(0, 5, len(places))
    cost = [0] + [10**9] * 60
    for j in range(1, 61):
        cost[j] = min(cost[i] + 20 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 20)
    ends = packing.best_cuts(places, penalties, 20)
    assert sum(20 - n for n in np.diff([0, *ends])) + sum(penalties[np.searchsorted(places, ends)]) == cost[-1]


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b\r\nX: y", None), (4, "c", ""), (5, "d", "é" * 5000), (None, "e", "<p>x</p>"), (1, "http://a", "<p>x</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = archives.archived_pages(spark, str(tmp_path), folder=f"{tmp_path}/warc").collect()
    assert len(rows) == 7 and all(r.problem is None for r in rows)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows if r.page_id}
    assert got == {1: (8, "response", None), 2: (8, "revisit", 1), 3: (0, "response", None), 4: (0, "revisit", 3), 5: (10000, "response", None)}


def test_damaged_records_name_their_problem():
    row = {"record_id": "r", "record_type": "response", "refers_to": None, "uri": "u", "payload": b"abc"}
    good = archives.record(row, "2020-01-01T00:00:00Z")
    assert archives.parse_record(good)["problem"] is None
    assert archives.parse_record(good.replace(b"abc", b"abd"))["problem"] == "wrong payload digest"
    assert archives.parse_record(good.replace(b"abc", b"abcd"))["problem"] == "wrong record length"
    assert archives.parse_record(b"")["problem"] == "no WARC header"


def test_list_entries_count_only_while_active(spark):
    changes = [("spam", "b.org", "add", 10), ("spam", "b.org", "add", 12), ("spam", "b.org", "remove", 20), ("bad", "c.net/x", "add", 5), ("bad", None, "add", 5)]
    changes = spark.createDataFrame(changes, "list_name string, pattern string, action string, changed_at long")
    captures = [(1, "http://a.B.org:80/q?z", 10), (2, "http://b.org", 20), (3, "https://c.net/x/y", 99), (4, "https://c.net/xx", 99), (5, None, 11), (6, "http://b.org", None)]
    got = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at long"), changes)
    assert {r.page_id: r.n_entries for r in got.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 0, 6: 0}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {1000 + i: 1000 for i in range(300)}


def test_fingerprints_within_four_bits_are_connected(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    values = np.unique(np.concatenate([values] + [values ^ simhash.flips(64, 2)[rng.integers(0, 2081, 40)] for _ in range(6)]))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    labels = simhash.join_labels(np.arange(len(values)), *np.nonzero(near))
    links = simhash.links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    a, b = (np.array([place[r[k]] for r in links]) for k in (0, 1))
    assert near[a, b].all()
    assert (simhash.join_labels(np.arange(len(values)), a, b) == labels).all()


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == 16
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[3] == 0 and group[11] == 10 and group[13] == 13
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:150] + rng.normal(size=(150, 16)) * 0.08]).astype(np.float32)
    label = [int(i % 3) for i in range(150)] * 3
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0].tolist(), None), (905, vectors[0].tolist(), 0), (906, [], 1)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, label))] + odd
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    vectors, label = np.concatenate([vectors, vectors[:1]]).astype(float), np.array([*label, 0])
    ids = np.array([*range(450), 905])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    component = simhash.join_labels(np.arange(451), *np.nonzero(near))
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist() and near.sum() > 500
    assert [got[i].component_id for i in ids] == ids[component].tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 906))


@pytest.mark.parametrize("common", [8192, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", common)
    a, b = made_up(200, 5).split(), made_up(70, 6).split()
    texts = [a, made_up(40, 7).split() + a[30:120] + b, b[:49], b + b, ["w"] * 300, ["w"] * 120 + a[:60], a[:49] + ["z"] + a[50:], []]
    found = repeated_passages.remove_repeats(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(a)), (99, None)], "doc_id long, text string"))
    seen, expected = set(), {None: " ".join(a), 99: ""}
    for i, words in enumerate(texts):
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
        seen.update(runs)
    assert {r.doc_id: r.kept_text for r in found.collect()} == expected


def test_a_passage_quoted_everywhere_stays_out_of_a_single_index(spark, monkeypatch):
    sizes, search = [], repeated_passages.searched

    def measured(shards, width):
        sizes.extend(r.bytes // 8 for r in shards.groupBy("shard").agg(F.sum(F.length("words")).alias("bytes")).collect())
        return search(shards, width)

    monkeypatch.setattr(repeated_passages, "searched", measured)
    quoted = made_up(60, 10)
    texts = [(i, f"{made_up(60, 100 + i)} {i} {quoted} {i} {made_up(60, 5000 + i)}") for i in range(3000)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.n_removed for r in found.where("doc_id > 0").select("n_removed").distinct().collect()} == {60}
    assert max(sizes) < 300_000  # words; all quotes with their surroundings have twice as many


def test_phrase_fingerprints_know_shared_passages():
    a, b = made_up(600, 8), made_up(600, 9)
    one, moved, other, empty, again = phrase_fingerprints.fingerprints([a, "xyz " + a, b, None, a])
    same = lambda x, y: np.mean([x[i : i + 4] == y[i : i + 4] for i in range(0, len(x), 4)])
    assert one == again and same(one, moved) > 0.8 and same(one, other) < 0.2 and set(empty) == {"0"}


def test_next_document_by_falling_id(spark):
    rows = spark.createDataFrame([(i, i, str(i)) for i in range(100)], "id long, version long, text string").repartition(7)
    assert {r.id: r.next_id for r in phrase_fingerprints.with_next(rows).collect()} == {i: (i - 1) % 100 for i in range(100)}


def test_toxicity_learns_from_labels_and_leaves_a_third_out(spark):
    rng = random.Random(4)
    insults = ["blorg", "snarf", "quib"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        words, toxic = made_up(60, i).split(), int(i % 4 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(60), rng.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + [(1000, None)], "doc_id long, text string")
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), trees=3).collect()
    assert len(found) == 401
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    right = [r.predicted == dict(labels)[r.doc_id] for r in found if r.held_out and r.doc_id < 400]
    assert sum(right) / len(right) > 0.95
    none = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(none) == 401 and all(r.score == 0 for r in none)
