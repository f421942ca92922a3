"""Every operator against a brute-force answer, an exact round trip or held-out rows, on small made-up rows.

The rows hold nulls, empty and very long texts, repeated rows and clashing column names.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (
    components,
    jobs,
    language,
    minhash,
    mixing,
    neighbours,
    packing,
    pages,
    repeats,
    toxicity,
    vector_duplicates,
    word_model,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "rt", "va", "sil", "", "dom", "pe")]
DOCS = "doc_id long, text string, source string, node string, piece int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared, base = sentence(rng, 60), sentence(rng, 200)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    texts += [f"{sentence(rng, 30)} {shared} {sentence(rng, 20)}" for _ in range(5)]
    texts += [base, base, base.replace(" ", "\n", 3), *(base.replace(base.split()[k], "changed") for k in (3, 90, 199))]
    texts += [None, "", " \t\n", "one", "One", "two words", sentence(rng, 9000), "la " * 400]
    found = [(k, text, None if k % 17 == 0 else f"s{k % 3}", "x", 1) for k, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, texts[4], "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 130 - 1)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in (*range(100, 130), 200)}


def test_further_links_join_components(spark):
    groups = components.components(spark.createDataFrame([(1, 2), (2, 3), (5, 6), (8, 9)], "a long, b long"))
    more = spark.createDataFrame([(6, 3), (3, 5), (2, 1), (20, 9), (30, 31)], "a long, b long")
    found = dict(map(tuple, components.joined_components(groups, more).collect()))
    assert found == {1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 8: 8, 9: 8, 20: 8, 30: 30, 31: 30}


def test_links_of_near_duplicates_need_one_python_process_a_task(spark, monkeypatch):
    plans = []

    def noted(table, store=components.stored):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return store(table)

    monkeypatch.setattr(components, "stored", noted)
    monkeypatch.setattr(minhash, "stored", noted)
    text = " ".join(f"{word}{k}" for k, word in enumerate(WORDS))
    found = minhash.near_duplicates(spark.createDataFrame([(1, text), (2, text + " more"), (3, "quite another text")], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    # what stands between two exchanges runs in one task
    assert max(part.count("InArrow ") for plan in plans for part in plan.split("Exchange")) == 1


def test_near_duplicates_match_all_pairs(docs, rows, none):
    sets = []
    for _, text, *_ in rows:
        words = words_of((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = minhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert minhash.near_duplicates(none).count() == 0
    left = minhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert len({group[k] for k, s in enumerate(sets) if s}) == left.where(F.col("text").rlike(r"\S")).count()


def test_short_texts_meet_in_a_large_bucket_of_long_ones(spark):
    sizes = {k: 100 + k // 1000 if k % 1000 == 0 else 1000 for k in range(2000)}
    nodes = spark.createDataFrame([(k, n, [5]) for k, n in sizes.items()], "node long, n_shingles long, bands array<long>")
    pairs = minhash.candidate_pairs(*minhash.small_and_large_parts(nodes, 75))
    assert pairs.where("a = 0 and b = 1000").count() == 1
    assert pairs.count() < 10 * len(sizes)


def test_a_member_of_many_large_parts_is_looked_up_once(spark):
    many = spark.createDataFrame([(band, node) for band in range(20) for node in range(40)], "band long, node long")
    known = spark.createDataFrame([(node, node % 3) for node in range(50)], "node long, component long")
    found = minhash.with_parts(many, known).collect()
    assert sorted((r.node, r.component, sorted(r["keys"])) for r in found) == [(node, node % 3, list(range(20))) for node in range(40)]


def test_no_link_is_lost_among_many_texts_of_one_template(spark):
    """Texts that share a template of just under the wanted similarity, and a few that are alike beyond it."""
    rng = random.Random(11)
    template = sentence(rng, 160)
    texts = [f"{template} {sentence(rng, 30)}" for _ in range(300)]
    texts += [f"{text.rsplit(' ', 8)[0]} {sentence(rng, 8)}" for text in texts[:40]]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in map(words_of, texts)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) == 40
    expected = {k: k for k in range(len(texts))} | dict(links)
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_repeated_passages_match_all_windows(docs, rows, none):
    texts = [words_of(row[1]) for row in rows]
    runs = Counter(tuple(w[k:k + 35]) for w in texts for k in range(len(w) - 34))
    expected = Counter()
    for row, words in zip(rows, texts, strict=True):
        gone = {j for k in range(len(words) - 34) if runs[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[row[0], len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.remove_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in found.collect()) == expected
    assert repeats.remove_repeats(none).count() == 0


def test_runs_stay_inside_a_text():
    phrase, first, last = repeats.anchors(np.arange(90, dtype=np.uint64), np.array([0, 34, 36, 0, 20]), 35)
    assert len(phrase) and first.min() == 34 and last.max() == 35


def test_packing_is_gapless_and_keeps_all_ids(docs, rows, none):
    from tokenizers import Tokenizer

    path = Path(os.environ.get("TOKENIZER_DIR", "."), "word_bpe_49k.json")
    if not path.exists():
        pytest.skip("no tokenizer files")
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 512):
            expected[doc_id, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())] += 1
    found = packing.pack_documents(docs, path.read_text(encoding="utf-8"), max_tokens=512).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    sequences: dict[int, list] = {}
    for r in sorted(found, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    assert all(r.offset == sum(x.length for x in s[:k]) for s in sequences.values() for k, r in enumerate(s))
    assert max(sum(r.length for r in s) for s in sequences.values()) <= 512
    assert packing.pack_documents(none, path.read_text(encoding="utf-8")).count() == 0


def test_words_get_the_tokenizers_own_ids_and_share_their_parts():
    from tokenizers import Tokenizer

    path = Path(os.environ.get("TOKENIZER_DIR", "."), "word_bpe_49k.json")
    if not path.exists():
        pytest.skip("no tokenizer files")
    tokenizer, encoder = Tokenizer.from_file(str(path)), packing.WordEncoder(path.read_text(encoding="utf-8"))
    # made-up texts with accents that join a letter in lower case only, and with names of special tokens
    texts = ["T\u0308 e\u0301", "\u00c9t\u00c9 \u0130x 'S x'LL i'm.", "a <|ENDOFTEXT|> b", "a<|endoftext|>B", "x\u00a0y \u2003 \x1c z", "\u4e2d1\u00b2", ""]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    encoded = []
    tokenize = encoder.parts.tokenize
    encoder.parts.tokenize = lambda part: encoded.append(part) or tokenize(part)
    list(encoder.encode([b"karvasil, Karvasil karvasil. (karvasil)"]))
    assert encoded.count("karvasil") == 1


def test_bounded_best_fit_closes_the_fullest():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_mixing_draws_poisson_counts(spark, docs, none):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") < 15_000, "big").otherwise("small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    counts = mixing.mix_sources(table, weights=weights).groupBy("source", "doc_id").count().collect()
    for source, documents, rate in (("big", 15_000, 2 / 3), ("small", 5_000, 2.0)):
        times = Counter(r["count"] for r in counts if r["source"] == source)
        for k in (1, 2, 3):
            share = math.exp(-rate) * rate ** k / math.factorial(k)
            assert abs(times[k] - documents * share) < 5 * (documents * share) ** 0.5
    mixed = mixing.mix_sources(docs, copy_col="piece")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mixing.mix_sources(docs, copy_col="piece").collect()))
    assert mixing.mix_sources(none).count() == 0


def test_sources_without_text_and_clashing_columns_are_kept(spark):
    rows = [*((k, "word " * 50, "big", k) for k in range(300)), (500, "", "empty", 1), (501, None, "empty", 2), (502, "", None, 3)]
    names = ["doc_id long", "text string", "source string", "_copy int", "place int", "steps int"]
    table = spark.createDataFrame([(*row, 4, 5) for row in rows], ", ".join(names))
    mixed = mixing.mix_sources(table, copy_col=None)
    assert mixed.columns == table.columns
    found = Counter(row.doc_id for row in mixed.collect())
    assert found[500] == found[501] == found[502] == 1 and 200 < found.total() < 400
    weights = spark.createDataFrame([("big", 1.0)], "source string, weight double")
    assert mixing.mix_sources(table, weights=weights).where("doc_id >= 500").count() == 0


def test_poisson_steps_of_large_rates(spark):
    rates = spark.createDataFrame([("a", 0.5, 9.0), ("b", 2000.0, 9.0), ("c", 0.0, 9.0)], "source string, rate double, chars double")
    found = {r.source: r.steps for r in mixing.poisson_steps(rates).collect()}
    assert set(found) == {"a", "b"} and found["a"][:2] == pytest.approx([math.exp(-0.5), 1.5 * math.exp(-0.5)])
    assert found["b"][-1] == pytest.approx(1) and 1990 < sum(step < 0.5 for step in found["b"]) < 2010


def test_languages_of_held_out_texts(spark, none):
    rng = random.Random(5)
    kinds = {"aa": ["the", "and", "of", "thing", "with"], "bb": ["der", "und", "nicht", "schön", "für"]}
    made = [(k, " ".join(rng.choices(kinds[lang], k=rng.randrange(3, 40))), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame([*made, (500, None, "aa"), (501, "12 !", None), (502, "½ 5²", None), (None, "the and of", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(table, jobs.id_fold(3, 1)).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in made)
    assert found[500].lang_pred == found[501].lang_pred == found[502].lang_pred == "und" and found[None].lang_pred == "aa"
    assert language.identify_languages(none.withColumn("lang", F.col("source")), jobs.id_fold(3, 1)).count() == 0


def test_hidden_insults_are_restored(spark):
    rng = random.Random(6)
    # invented texts; the two mild insults mark those labelled toxic
    made = [(k, f"{sentence(rng, 20)} {rng.choice(['idiot', 'moron']) if k % 5 == 0 else 'person'} {sentence(rng, 5)}", int(k % 5 == 0)) for k in range(300)]
    hidden = ["you 1d10t", "an i d i o t here", "idiooot", "m.o.r.o.n", None, "", "a fine person"]
    table = spark.createDataFrame([*((k, text) for k, text, _ in made), *enumerate(hidden, 1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in made], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, labels, jobs.id_fold(5, 0)).collect()}
    assert all(found[k] == toxic for k, _, toxic in made)
    assert [found[k] for k in range(1000, 1007)] == [1, 1, 1, 1, 0, 0, 0]
    assert toxicity.remove_toxic(table, labels).count() == 300 - 60 + 3


def test_insults_with_signs_at_the_end_or_doubled_letters_are_restored(spark):
    rng = random.Random(6)
    # invented texts; the two mild insults mark those labelled toxic
    made = [(k, f"{sentence(rng, 20)} {rng.choice(['idiot', 'moron']) if k % 5 == 0 else 'person'} {sentence(rng, 5)}", int(k % 5 == 0)) for k in range(300)]
    hidden = ["you 1d107", "a moroon", "an idiiot", "a good person!", "he is a m o r o n", "y o u   i d i o t", "an  i  d  i  o  t", "p e r s o n"]
    table = spark.createDataFrame([*((k, text) for k, text, _ in made), *enumerate(hidden, 1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in made], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, labels, jobs.id_fold(5, 0)).collect()}
    assert [found[k] for k in range(1000, 1008)] == [1, 1, 1, 0, 1, 1, 1, 0]


def test_word_model_beats_single_words(docs, rows, none):
    found = word_model.score_texts(docs, jobs.id_fold(7, 2)).collect()
    texts = [(doc_id, [*words_of((text or "").lower()), b""]) for doc_id, text, *_ in rows]
    out = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in texts]
    counts = Counter(w for (_, words), held in zip(texts, out, strict=True) if not held for w in words)
    total = sum(counts.values())
    expected = Counter((doc_id, held, len(words), sum(counts[w] > 0 for w in words), total,
                        round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 4))
                       for (doc_id, words), held in zip(texts, out, strict=True))
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert word_model.score_texts(none, jobs.id_fold(7, 2)).count() == 0


def test_word_model_counts_pairs_of_rare_words(spark):
    rng = random.Random(8)
    # invented words: each left one is followed by its own right one, and none is frequent
    chosen = [rng.sample(range(600), 40) for _ in range(300)]
    whole = [" ".join(f"left{k} right{k}" for k in text) for text in chosen]
    parted = [" ".join(f"left{a} right{b}" for a, b in zip(text, text[1:] + text[:1], strict=True)) for text in chosen[:20]]
    table = spark.createDataFrame(list(enumerate(whole + parted)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in word_model.score_texts(table, (F.col("doc_id") < 20) | (F.col("doc_id") >= 300)).collect()}
    for k in range(20):
        assert found[k].base_score == pytest.approx(found[300 + k].base_score)
        assert found[k].score > found[300 + k].score + 80


def test_page_text_follows_the_host(spark):
    page = '<html><nav><a href="/">Menu</a></nav><div class="c1">{}</div><div class="ad box">Buy &amp; buy {}</div><footer>End</footer>'
    rows = [(k, f"https://a.example/{k}", page.format("<h1>T</h1><p>Long te<b>xt</b> &lt;here&gt; " + "word " * 30, "")) for k in range(5)]
    rows += [(9, "https://A.example/9", page.format("<p>Short", "more " * 50)), (10, None, None), (11, "u", "<script>x</script>")]
    found = {r.page_id: r for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "T Long text <here> " + " ".join(["word"] * 30) and found[0].n_chars == len(found[0].text)
    assert found[9].text == "Short" and found[10].text == found[11].text == ""


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article><p>All of it</article>', '<body class="has-sidebar"><div><p>All of it</div>',
    '<body><article class="post comments-open"><p>All of it</article>', '<body><main id="content" class="widget"><p>All of it</main>'])
def test_names_about_layout_leave_the_text(page):
    assert pages.main_text(page + '<div class="site-footer">End</div><div class="comments">Reply</div>', None) == "All of it"


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>All of it</article>",
    '<article><section id="related-work"><p>All</section><section id="search"><p>of it</section></article>',
    '<article><div data-id="share"><p>All of it</div><div class="share-buttons">Send</div></article>',
    '<article><div title="an id=menu"><p>All of it</div><section id="comments">Hello</section><div class="related-posts">More</div></article>'])
def test_chapters_and_pages_without_a_closed_head_keep_their_text(page):
    assert pages.main_text(page, None) == "All of it"


@pytest.mark.parametrize("inner", [
    "<p>First words<ul><li>{0}<li>{0}</ul><p>Last words", "<p>First words<table><tr><td>{0}<td>{0}</table>",
    '<section class="a"><p>First words</section><section class="b"><p>{0}</section>',
    '<div class="part"><p>First words</div><div class="part"><p>{0}</div>'])
def test_a_container_has_the_text_of_its_lists_tables_and_sections(inner):
    long = "word " * 12
    page = f'<body><div><a href="/">Other pages</a></div><div class="content">{inner.format(long)}</div>'
    path = pages.best_path(pages.text_blocks(page))
    assert path == "/body/div.content"
    assert pages.main_text(page, path) == " ".join(re.sub("<[^>]*>", " ", inner.format(long)).split())


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    made = [[float(x) for x in centres[k % 12] + rng.standard_normal(16) * 0.25] for k in range(600)]
    made += [made[0]] * 5 + [[0.0] * 16, None, [float("nan")] * 16, [None] + [1.0] * 15]
    return [(k, v, None if k == 7 else k % 2) for k, v in enumerate(made)]


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def test_neighbours_recall(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, block_rows=200, chunk_rows=10).collect()
    good = [(k, np.array(v)) for k, v, _ in vectors if usable(v)]
    by_query = {q: sorted(((-float(w @ v), k) for k, w in good if k != q))[:20] for q, v in good if q % 20 == 0}
    assert Counter(r.query_id for r in found) == dict.fromkeys(by_query, 20)
    assert sum(r.vec_id in {k for _, k in by_query[r.query_id]} for r in found) >= 0.9 * len(found)
    assert neighbours.nearest(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_queries_search_a_block_together_and_ties_go_to_smaller_ids(monkeypatch):
    made = np.random.default_rng(8).standard_normal((900, 16))
    made[300:600] = made[7]
    ids, asked, measured = np.arange(900)[::-1].copy(), np.arange(0, 900, 20), []
    distances = neighbours.ProjectedTree.distances
    monkeypatch.setattr(neighbours.ProjectedTree, "distances", lambda tree, points: measured.append(len(points)) or distances(tree, points))
    found = list(zip(*neighbours.search(ids, made, ids[asked], made[asked], 20, 1 - 1e-12), strict=True))
    assert len(measured) == 1
    for query in asked:
        scores = (made * made[query]).sum(axis=1)
        expected = sorted((-score, vec_id) for score, vec_id in zip(scores, ids, strict=True) if vec_id != ids[query])[:20]
        assert [(-score, vec_id) for query_id, vec_id, score in found if query_id == ids[query]] == expected


def test_vector_links_match_all_pairs(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    good = {k: np.array(v) / np.linalg.norm(v) for k, v, label in vectors if usable(v) and label is not None}
    links, group = Counter(), {k: k for k, *_ in vectors}
    for a in good:
        for b in good:
            if b < a and (a - b) % 2 == 0 and good[a] @ good[b] >= 0.8:
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = vector_duplicates.link_vectors(table, least=0.8, interval_rows=50).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {k: (links[k], group[k], group[k] == k) for k in group}
    assert vector_duplicates.link_vectors(table.where("vec_id < 0")).count() == 0
