"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.context_mixing import score_texts
from marketlens.llm.edit_fingerprints import add_fingerprints, edit_copies, likeness
from marketlens.llm.line_dedup import drop_common_lines
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import bucket_lengths, count_words, pack
from marketlens.llm.sketches import packed_bits, unpacked_bits
from marketlens.llm.substring_dedup import drop_repeated_passages
from marketlens.llm.suffix_dedup import drop_repeated_bytes, interval_owners, packed_snippets, shared_snippets, unpacked_snippets
from marketlens.llm.templates import find_benchmark_items
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.weak_labels import add_quality

SCHEMA = "doc_id long, text string, n_words string, Score int, _id int, _Starts int, _places int"


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(1, 160))) for i in range(40)}
    passage = " ".join(rng.choices(words, k=70))
    for i in (5, 9, 12):
        texts[i] = f"{texts[i]} {passage}\nShared Line \n{texts[i + 1]}"
    texts |= {40: texts[3], 41: texts[3], 42: texts[7] + " x", 43: None, 44: "", 45: " \n\t ", 46: "one", 47: "ONE", 48: "shared line", 49: (passage + " ") * 3, 50: "a\0b " * 60}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "clash", 1, 2, 3, 4) for i, x in texts.items()], SCHEMA).repartition(3)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _covered(items: dict, size: int) -> dict:
    """Per id, which items a window that starts in a smaller id too covers."""
    first, out = {}, {}
    for i in sorted(items):
        out[i] = [False] * len(items[i])
        for j in range(len(items[i]) - size + 1):
            if first.setdefault(tuple(items[i][j : j + size]), i) < i:
                out[i][j : j + size] = [True] * size
    return out


def test_repeated_passages(docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", x or "") for i, x in texts.items()}
    gone, got = _covered(words, 50), _by_id(drop_repeated_passages(docs))
    for i, own in words.items():
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == (" ".join(w for w, g in zip(own, gone[i]) if not g), len(own), sum(gone[i]))
    assert got[41]["n_removed"] == len(words[3]) * (len(words[3]) >= 50) and got[0]["_id"] == 2


def test_passages_shared_in_parts(spark):
    """Documents that share overlapping stretches of one text, each with other words around."""
    rng = random.Random(9)
    book = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(600)]
    words = {0: []}
    for i in range(1, 60):
        a = rng.randint(0, 500)
        stretch = book[a : a + rng.randint(40, 200)]
        words[i] = [f"x{i}"] * rng.randint(0, 3) + stretch + [f"y{i}"] * rng.randint(0, 2) + (stretch if i % 9 == 0 else [])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "doc_id long, text string").repartition(4)
    gone = _covered(words, 50)
    for width in (1 << 16, 7):
        got = _by_id(drop_repeated_passages(docs, sketch_width=width))
        assert {i: r["text"].split() for i, r in got.items()} == {i: [w for w, g in zip(own, gone[i]) if not g] for i, own in words.items()}


def test_repeated_bytes(docs, texts):
    data = {i: (x or "").encode() for i, x in texts.items()}
    gone, got = _covered(data, 50), _by_id(drop_repeated_bytes(docs))
    for i, own in data.items():
        spans = sum(g and not (j and gone[i][j - 1]) for j, g in enumerate(gone[i]))
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) == (bytes(b for b, g in zip(own, gone[i]) if not g), sum(gone[i]), spans)


def test_snippets_travel_in_less_room_than_their_bytes():
    """Snippets of made-up words."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    rows = [{"_mark": rng.randint(-(1 << 31), (1 << 31) - 1), "_piece": " ".join(rng.choices(words, k=12)).encode(), "_first": i, "_last": i + 1} for i in range(200_000)]
    found = pa.Table.from_pylist(rows, pa.schema({"_mark": pa.int32(), "_piece": pa.binary(), "_first": pa.int64(), "_last": pa.int64()}))
    packed = list(packed_snippets(found))
    assert sum(x.nbytes for x in packed) < 0.7 * sum(len(r["_piece"]) for r in rows)
    assert pa.concat_tables(unpacked_snippets(packed)).sort_by([("_first", "ascending")]) == found


def test_snippets_of_marks_that_several_documents_have():
    """Made-up snippets: copies, different ones with one mark, and marks of a single document."""
    rng = random.Random(4)
    rows = sorted((rng.randint(-4000, 4000), rng.choice([b"same", b"other", b"third"]), rng.randint(0, 9)) for _ in range(20_000))
    mark, piece, ids = (list(x) for x in zip(*rows))
    got = shared_snippets(pa.Table.from_pydict({"_mark": mark, "_piece": piece, "_first": ids, "_last": ids}))
    owners, first = {}, {}
    for m, x, i in rows:
        owners.setdefault(m, set()).add(i)
        first[m, x] = min(i, first.get((m, x), i))
    found = list(zip(got.column("_mark").to_pylist(), got.column("_piece").to_pylist(), got.column("_first").to_pylist()))
    assert sorted(found) == sorted((m, x, i) for (m, x), i in first.items() if len(owners[m]) > 1)
    assert [m for m, _, _ in found] == sorted(m for m, _, _ in found)


@pytest.mark.parametrize("size, most", [(50, 1 << 22), (50, 100), (13, 40), (5, 1 << 22)])
def test_owners_of_one_phrase_in_many_surroundings(size, most):
    """A made-up phrase between random letters, sorted at once and in many small passes."""
    rng = random.Random(6)
    phrase = "".join(rng.choices("abcd", k=size))
    pieces = [("".join(rng.choices("ab", k=rng.randint(0, 9))) + phrase + "".join(rng.choices("ab", k=rng.randint(0, 9)))).encode() for _ in range(90)]
    rank = np.array(rng.sample(range(90), 90))
    least: dict[bytes, int] = {}
    for r, piece in zip(rank, pieces):
        for j in range(len(piece) - size + 1):
            least[piece[j : j + size]] = min(r, least.get(piece[j : j + size], 90))
    bounds = np.append(0, np.cumsum([len(x) for x in pieces]))
    place, snippet, owner = interval_owners(np.frombuffer(b"".join(pieces), np.uint8), bounds, rank, size, most)
    data = b"".join(pieces)
    assert len(place) == sum(len(x) - size + 1 for x in pieces) and (snippet == np.searchsorted(bounds, place, "right") - 1).all()
    assert [least[data[p : p + size]] for p in place] == owner.tolist()


@pytest.mark.parametrize("keep_first", [True, False])
def test_common_lines(docs, texts, keep_first):
    lines = {i: (x or "").split("\n") for i, x in texts.items()}
    count = Counter(k for own in lines.values() for k in {x.strip().lower() for x in own} if k)
    got, seen = _by_id(drop_common_lines(docs, min_docs=3, keep_first=keep_first)), set()
    for i in sorted(lines):
        kept = []
        for line in lines[i]:
            key = line.strip().lower()
            if count[key] < 3 or keep_first and key not in seen:
                kept.append(line)
            seen.add(key)
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines[i]), len(lines[i]) - len(kept))


def _near_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Per id, its number of distinct word pairs and its group, from comparing all texts."""
    sets = {}
    for i, x in texts.items():
        w = (x or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, texts):
    got = _by_id(near_duplicates(docs, size=2))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == _near_groups(texts)


def test_near_duplicates_linked_past_the_smallest_id(spark):
    # Every text is an edit of the first, but too far from it; those of one variant are near each other.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = {0: " ".join(base)}
    for variant in range(6):
        changed = {k: f"v{variant}x{k}" for k in rng.sample(range(150), 20)}
        for copy in range(5):
            edits = changed | {k: f"c{variant}x{copy}x{k}" for k in rng.sample(range(150), 3)}
            texts[len(texts)] = " ".join(edits.get(k, w) for k, w in enumerate(base))
    expected = _near_groups(texts)
    assert len({g for _, g in expected.values()}) == 7
    got = _by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=2))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (7, 7), (None, 3)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 100: 90}


def test_few_links_stay_in_few_tasks(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(links)
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert found.where("component = 0").count() == 21
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_sparse_filter_travels_small():
    bits = np.zeros(1 << 20, np.uint8)
    bits[[5, 70_000]] = 3
    packed = packed_bits(bits)
    assert len(packed) < 1000
    assert (unpacked_bits(packed, 8 << 20) == bits).all()


def test_model_takes_little_memory_where_it_is_assembled(docs):
    tracemalloc.start()
    try:
        score_texts(docs, docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 << 20


def test_edit_fingerprints(docs, texts):
    got = _by_id(add_fingerprints(docs, {"text": "print"}))
    assert got[3]["print"] == got[40]["print"] and got[43]["print"] == got[44]["print"]
    assert likeness(got[7]["print"], got[42]["print"]) > 0.8 > 0.4 > likeness(got[7]["print"], got[8]["print"])
    groups = {r["doc_id"]: r["component"] for r in edit_copies(add_fingerprints(docs, {"text": "print"}), fingerprint="print").collect()}
    assert groups[3] == groups[40] == groups[41] == 3


def test_edited_copies_among_unrelated_texts_with_equal_bands(spark):
    # Made-up texts of two letters, so that the smallest id of a band is mostly an unrelated text.
    rng = random.Random(4)
    texts = {i: "".join(rng.choices("ab", k=40)) for i in range(150)}
    texts |= {200 + i: texts[i] for i in range(100, 150)} | {400 + i: texts[i][:-1] + "c" for i in range(100, 150)}
    prints = add_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), {"text": "fingerprint"}).checkpoint()
    own = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    groups = {r["doc_id"]: r["component"] for r in edit_copies(prints).collect()}
    pairs = [(i, i + k) for i in range(100, 150) for k in (200, 400) if likeness(own[i], own[i + k]) >= 0.8]
    assert len(pairs) > 80 and all(groups.get(a, a) == groups.get(b, b) for a, b in pairs)
    assert len({groups.get(i, i) for i in range(150)}) > 75


def test_text_probabilities(docs, texts):
    tokens = {i: (x or "").lower().split() + [None] for i, x in texts.items()}
    count = Counter(w for i, own in tokens.items() if i % 2 for w in own)
    total, got = sum(count.values()), _by_id(score_texts(docs, docs.where("doc_id % 2 = 1"), broadcast_words=20))
    for i, own in tokens.items():
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in count for w in own), total)


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_unseen_words_cost_their_bytes(spark, docs, broadcast_words):
    # Made-up words that share their first letters, and so their code.
    digits = "".join(random.Random(2).choices("0123456789", k=38))
    rows = [(0, "abzz"), (1, "abzzz"), (2, f"ab{digits}"), (3, f"ab{digits} ab{digits}"), (4, f"AB{digits}")]
    got = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), docs, broadcast_words=broadcast_words).collect()}
    least = 38 * np.log10(10)
    assert got[1] < got[0] and got[2] < got[0] - least / 2 and got[3] < got[2] - least / 2
    assert got[4] == pytest.approx(got[2])


def test_benchmark_items_with_changed_slots(spark):
    item = "A farmer sells 12 apples to Anna for 3 dollars and keeps the other half of them for his old horse in the barn"
    changed = item.replace("12", "45").replace("Anna", "Boris").replace("3", "7")
    docs = spark.createDataFrame([(1, f"Some words before. {item} and after."), (2, f"x y z {changed}"), (3, "A farmer sells hay"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["n_changed"]) for r in find_benchmark_items(docs, items).collect()}
    assert got == {1: (7, 0), 2: (7, 3)}


def test_benchmark_items_in_capitals_names_and_numbers(spark):
    # Made-up items: plain prose, a title, and a row of numbers.
    prose = "the old miller étienne carries 4 sacks of flour over the narrow bridge before the rain begins to fall"
    title = "The Silent Keeper Of The Northern Lighthouse And Her Seven Clever Ravens"
    numbers = "add 17 23 42 58 61 77 80 94 and 105"
    rows = [(1, f"NEWS TODAY {prose.upper()} SAYS A NEIGHBOUR"), (2, f"we read {title} aloud"), (3, f"now {numbers} please"), (4, title.lower()), (5, "The Loud Keeper Of A Southern Farm And His Two Lazy Dogs"), (6, "add 1 2 3 4 5 6 7 8 and 9")]
    items = spark.createDataFrame([(1, prose), (2, title), (3, numbers)], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} >= {(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 2, 0)}
    assert 5 not in {r["doc_id"] for r in found}


def test_packing(docs, texts):
    lengths = Counter(len((x or "").split()) for x in texts.values())
    ends = bucket_lengths(lengths, 4)
    got = _by_id(pack(count_words(docs), buckets=4, token_budget=500))
    batches = Counter((r["bucket_tokens"], r["batch"]) for r in got.values())
    assert len(got) == len(texts) and {b for b, _ in batches} == set(ends)
    assert all(n * bucket <= max(500, bucket) for (bucket, _), n in batches.items())
    assert all(min(e for e in ends if e >= r["n_tokens"]) == r["bucket_tokens"] for r in got.values())


def test_toxicity_and_quality(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choices("the cat sat on a warm mat near old town hall".split(), k=20)) + "." for _ in range(200)]
    rows = [(i, x + (" grumblehead" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, x in enumerate(plain)] + [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 100").select("doc_id", "toxic"))
    scored = score_toxicity(docs, model).where("doc_id between 100 and 199")
    assert scored.where((F.col("score") >= 0.3).cast("int") != F.col("toxic")).isEmpty()
    shouted = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.replace(F.upper("text"), F.lit(" "), F.lit("$$$!! "))).otherwise(F.col("text"))).where("doc_id < 200")
    judged = add_quality(shouted)
    assert judged.where((F.col("quality") < 0.5) != (F.col("doc_id") % 5 == 0)).count() <= 5


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    for found in (
        drop_repeated_passages(none), drop_repeated_bytes(none), drop_common_lines(none), near_duplicates(none), pack(count_words(none)), add_quality(none),
        add_fingerprints(none, {"text": "p"}), score_texts(none, none), score_toxicity(none, fit_toxicity(none, labels)), find_benchmark_items(none, none, item="doc_id"),
    ):
        assert found.count() == 0
