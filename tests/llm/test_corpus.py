"""Corpus operators against plain computations over small tables, which hold
nulls, empty and very long texts, repeated rows and clashing column names."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seriesflow.llm import (
    common,
    decontamination,
    html_text,
    packing,
    paragraphs,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from seriesflow.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, score string"


def prose(draw, words, vocabulary=3000):
    return " ".join(f"w{draw.randrange(vocabulary)}" + ("," if draw.random() < 0.1 else "") for _ in range(words))


def texts():
    """Invented texts: originals, copies, edited copies and odd cases."""
    draw = random.Random(3)
    base = [prose(draw, 120) + "\n" + prose(draw, 60) for _ in range(25)]
    edited = []
    for text in base[:10]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        edited.append(" ".join(words))
    long = prose(draw, 9000)
    return [*base, *edited, *base[:4], None, "", " \n\t ", "one", "One TWO", "x" * 700, "ab" * 300, "é" * 130 + " " + "日本語" * 60, long, long[5000:9000]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", "s", None, "clash", None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 90), (90, 95), (7, 7)]
    got = common.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    want = components({n for link in links for n in link}, links)
    assert dict(map(tuple, got)) == want
    assert len(got) == len(want)


def test_near_duplicates(docs, rows, empty):
    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components(prints, links)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 5])
def test_pairs_at_other_distances(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(63) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in draw.sample(range(63), draw.randrange(1, 8))) for v in list(values)}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    assert {tuple(r) for r in got.collect()} == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}


def test_suffix_order():
    draw = np.random.default_rng(0)
    for _ in range(300):
        text = [*draw.integers(1, draw.integers(2, 5), draw.integers(0, 30)).tolist() * 2, 0]
        assert suffix_order(np.array(text)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_repeats(docs, rows, empty):
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if (window := raw[k:k + 100]) in seen:
                gone[k:k + 100] = True
            seen.add(window)
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i] = (len(raw), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).digest())
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in got} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = prose(random.Random(8), 60)
    twice = spark.createDataFrame([(1, text), (1, text), (None, "a"), (None, None)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(twice).collect()] == [0, 0, 0, 0]
    words = text.split(" ")
    later = spark.createDataFrame([(1, text), (1, text), (2, " ".join([*words[:30], "changed", *words[31:]]))], "doc_id long, text string")
    removed = sorted((r.doc_id, r.n_removed > 100) for r in repeats.remove_repeats(later).collect())
    assert removed == [(1, False), (1, False), (2, True)]


def test_repeated_paragraphs(docs, rows, empty):
    lines = [(i, k, line.split()) for i, t in rows for k, line in enumerate((t or "").split("\n")) if len(line.split()) >= 5]
    sets = {(i, k): {tuple(w[n:n + 5]) for n in range(len(w) - 4)} for i, k, w in lines}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = components(sets, links)
    want = {(*node, root[0]) for node, root in classes.items() if node != root}
    got = paragraphs.repeated_paragraphs(docs, min_passage=10**6).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id) for r in got} == want
    assert paragraphs.repeated_paragraphs(empty).count() == 0


def test_short_paragraphs_repeat(spark):
    lines = ["one two three four five", "a line of eight words that comes again", "only four words here"]
    rows = [(k, "\n".join([f"text {k} begins with words of its own", *lines])) for k in range(3)]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id) for r in got} == {(k, p, 0) for k in (1, 2) for p in (1, 2)}


def test_passages_inside_other_paragraphs(spark):
    draw = random.Random(9)
    passages = [prose(draw, 60) for _ in range(40)]
    rows = [(100 * k + n, f"{prose(draw, 70 + n)} {passage} {prose(draw, 40)}") for k, passage in enumerate(passages) for n in range(3)]
    rows += [(9000, None), (None, rows[0][1]), (9001, prose(draw, 30)), (9001, "same id\n" + prose(draw, 300))]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    for r in got:
        stretch = " ".join(texts[r.doc_id].split()[r.first_word:r.first_word + r.n_words])
        assert stretch in passages[r.doc_id // 100] and r.kept_doc_id < r.doc_id and r.kept_doc_id // 100 == r.doc_id // 100
    assert len({r.doc_id for r in got}) >= 0.9 * 80


def test_edited_copies_of_a_paragraph_meet_few_others(spark):
    """Copies that are too far from their original are not compared with each other."""
    draw = random.Random(10)
    words = prose(draw, 30).split()
    edited = [" ".join([*words[:k % 20 + 5], f"edit{k}", *words[k % 20 + 6:]]) for k in range(300)]
    sets = [(k, paragraphs.shingles(text.split(), 5).astype(np.int64).tolist()) for k, text in enumerate(edited)]
    sets = spark.createDataFrame(sets, "hash long, words array<long>")
    apart = sets.selectExpr("1L as value", "hash as a", "hash as a_group")
    others = sets.selectExpr("1L as value", "hash as b", "hash as b_group", "-1L as hub")
    assert paragraphs._possible_pairs(apart, others, sets, 0.8).count() == 0


def test_quality_rules(docs, rows, empty):
    got = {r.doc_id: r for r in quality_rules.quality_filter(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        if inside is not None:
            assert got[i].n_repeat_words == len(inside)
    assert not got[29 + 10].kept and got[0].kept
    assert quality_rules.quality_filter(empty).count() == 0


def test_bounds_follow_the_source(spark):
    draw = random.Random(1)
    rows = [(k, prose(draw, 80) + (" ##" * 20 if k % 2 else ""), "en", "marked" if k % 2 else "plain") for k in range(800)]
    rows.append((900, prose(draw, 80) + " ##" * 20, "en", "plain"))
    kept = {r.doc_id: r.kept for r in quality_rules.quality_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(900)
    assert sum(kept[k] for k in range(0, 800, 2)) > 395


def test_page_text(spark):
    template = "<p>All rights belong to the site that made this page.</p>"
    pages = [(k, "https://Site.example/a", f"""<html><head><title>t</title></head><body><nav><a>menu</a></nav><main><h1>Title {k}</h1>
        <p class="x > y">Fish &amp; <b>chips</b>\n {k}<p>Second&nbsp;part<br>of {k}{template}<div class="comments">reader</div></main>
        <footer>foot</footer><script>if (a < b) "</p>"</script><!-- <p>no</p> --></body>""") for k in range(8)]
    pages += [(90, None, None), (91, "", ""), (92, "x", "plain < text"), (93, "u", '<p title="open>never')]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for k in range(8):
        assert got[k] == f"Title {k}\nFish & chips {k}\nSecond part of {k}"
    assert (got[90], got[91], got[92]) == ("", "", "plain < text")


def test_packing(docs, rows, empty):
    path = packing.default_vocabulary()
    tokens = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).toPandas()
    for i, text in rows:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 1024).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    got = got.sort_values(["sequence_id", "offset"])
    assert ((got.groupby("sequence_id").length.cumsum() - got.length) == got.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.pack_documents(empty, path).count() == 0


def test_fullest_filling_is_the_best():
    draw = np.random.default_rng(4)
    for _ in range(100):
        counts = np.zeros(41, int)
        for length in draw.integers(3, 41, 7):
            counts[length] += 1
        lengths = np.repeat(np.arange(41), counts).tolist()
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums}
        taken = packing.fullest(counts, 40)
        assert sum(taken) == max(s for s in sums if s <= 40)
        assert all(taken.count(t) <= counts[t] for t in taken)


def test_shards(docs, rows, empty):
    got = sharding.shard_by_bytes(docs, shards=4).toPandas()
    assert dict(zip(got.doc_id, got["size"])) == {i: len((t or "").encode()) + 8 for i, t in rows}
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    places = dict(zip(got.doc_id, got.shard))
    assert len({places[i] for i, t in rows if not t}) == 1
    assert sharding.shard_by_bytes(empty).count() == 0


def test_differencing_balances():
    sizes = np.random.default_rng(2).integers(1, 5000, 2000).tolist()
    sums = np.bincount(sharding.difference(sizes, 24), sizes)
    assert len(sums) == 24 and sums.max() - sums.min() <= 5


def test_leaks(spark, docs, empty):
    draw = random.Random(5)
    items = [(k, prose(draw, 40)) for k in range(6)] + [(10, None), (11, ""), (12, "two words"), (None, "x")]
    edited = items[1][1].split()
    edited[10], edited[25] = "other", "and more"
    rows = [(100, prose(draw, 200) + " " + items[0][1].upper() + " " + prose(draw, 50)), (101, " ".join(edited)), (102, prose(draw, 500)), (103, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (5000, 3):
        found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, items_per_pass=per_pass)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1)}
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_short_items_and_scripts_without_blanks(spark):
    # invented texts; the last one holds only a part of item 3
    items = [(1, "Two words"), (2, "single"), (3, "北京是中国的首都吗"), (4, "กรุงเทพเป็นเมืองหลวง")]
    rows = [(1, "here are two words in a row"), (2, "two other words"), (3, "A single, word"), (4, "问：北京是中国的首都吗？答：是"),
            (5, "ตอบ กรุงเทพเป็นเมืองหลวงของไทย"), (6, "上海是中国的城市")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.item_words) for r in found.collect()} == {(1, 1, 2), (3, 2, 1), (4, 3, 9), (5, 4, len(items[3][1]))}


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(9)
    vectors = [(np.sort(draw.choice(30, 4, replace=False)), draw.random(4)) for _ in range(500)]
    dense = np.zeros((500, 30))
    for k, (terms, weights) in enumerate(vectors):
        dense[k, terms] = weights
    index = toxicity.BlockMaxIndex(vectors, 30)
    for terms, weights in vectors[:50]:
        _, scores = index.nearest(terms, weights, 10)
        assert np.allclose(scores, np.sort(dense[:, terms] @ weights)[::-1][:10])


@pytest.mark.parametrize("module, label, folds, fold, least", [(toxicity, "toxic", 4, 2, 0.93), (quality_model, "quality", 3, 1, 0.97)])
def test_held_out_accuracy(spark, data_root, docs, rows, empty, module, label, folds, fold, least):
    folder = os.path.join(data_root, "sf0.1")
    corpus, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    model = module.fit(corpus, labels.where(~held), label)
    got = module.score(corpus, model).join(labels.where(held), "doc_id").select("score", label).toPandas()
    assert ((got.score >= 0.5) == (got[label] == 1)).mean() >= least
    odd = module.score(docs, model).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)
    assert module.score(empty, model).count() == 0
    module.fit(empty, labels.limit(0), label)


def test_training_reads_every_passage(spark, monkeypatch):
    read = []
    monkeypatch.setattr(quality_model.GatedAttention, "fit", lambda model, x, starts, labels: read.extend(np.diff([*starts, len(x)]).tolist()))
    docs = spark.createDataFrame([(1, "a" * 100 * quality_model.PASSAGE), (2, "short")], "doc_id long, text string")
    quality_model.fit(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert sorted(read) == [1, 100]


def test_large_and_null_ids_stay_exact_in_packing(spark):
    ids = [None, None, 2**60 + 1, 2**60 + 2, 2**60 + 3]
    pieces = spark.createDataFrame([(i, 0, 0, 10 + k % 2, k) for k, i in enumerate(ids)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long").coalesce(1)
    placed = packing.pack(pieces, capacity=32).collect()
    assert sorted((r.doc_id or 0) for r in placed) == sorted(i or 0 for i in ids)
    assert len({(r.sequence_id, r.offset) for r in placed}) == 5


def test_rows_without_an_id_of_their_own_are_rejected(spark, data_root):
    """Null and repeated ids: one of four equal texts stays, and leaks go."""
    folder = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    text = prose(random.Random(4), 80)
    docs = spark.createDataFrame([(i, text) for i in (1, 1, None, 5)] + [(None, item), (None, "another text of a few words")], "doc_id long, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert [r.text for r in once.collect()].count(text) == 1 and once.count() == 3
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert clean.count() == 5 and item not in {r.text for r in clean.collect()}
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_return_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("component_id", F.lit("clash"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
