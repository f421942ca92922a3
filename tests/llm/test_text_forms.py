"""Byte-pair ids, fill-in-the-middle forms and runs of phrases, against plain versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_pairs, infilling, periodic

SCHEMA = "doc_id long, text string, ids int, form string, runs string"
MADE_UP = [
    None, "", " ", "\n\t \r", "one", " one", "one ", "two  words\n", "it's they'll 12345 a1b2 --- ...   x",
    "é àü 日本語    x ½ 🙂🙂", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "has <P> in it", "a<M>", "<S",
    "na " * 3000, "x" * 20_000, "-" * 999, "ab ab ab ab c c c c c c", "՘࢏ new letters ՘",
    "tab\tand\x0bfeed\x0cend\x85 kept", "to be or not to be " * 5 + "that is",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = MADE_UP + ["".join(rng.choices("ab c\n'sé.<P>1", k=rng.randrange(80))) for _ in range(300)]
    return [*enumerate(texts), (3, texts[3]), (None, "no id at all, but a text"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, 1, "x", None) for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def encoder(tokenizer_json):
    return byte_pairs.Encoder(tokenizer_json)


def ids_of(encoded: bytes) -> list[int]:
    return [int.from_bytes(encoded[at:at + 4], "little") for at in range(0, len(encoded), 4)]


def test_ids_are_those_of_the_tokenizers_library(docs, rows, tokenizer, tokenizer_json):
    encoded = byte_pairs.encode_texts(docs, tokenizer_json)
    decoded = byte_pairs.decode_ids(encoded.withColumn("kept", F.col("ids")).withColumn("text", F.lit(0)), tokenizer_json)
    assert decoded.columns == ["doc_id", "kept", "text"]
    found = sorted((tuple(row) for row in decoded.collect()), key=repr)
    wanted = [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in rows]
    assert found == sorted(((i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in wanted), key=repr)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("aeinst '\n-0é"), max_size=5))
def test_any_text_encodes_alike(encoder, tokenizer, texts):
    assert [ids_of(ids) for ids in encoder.encode(texts)] == [
        row.ids for row in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_forgotten_words_are_encoded_again(tokenizer, tokenizer_json, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    encoder = byte_pairs.Encoder(tokenizer_json)
    for text in ("unbelievable stories were told", "stories unbelievably long", "told and told again") * 2:
        assert ids_of(encoder.encode([text])[0]) == tokenizer.encode(text, add_special_tokens=False).ids


def test_latin_characters_split_as_in_the_tokenizer_and_endings_are_looked_up_once(tokenizer_json, tokenizer):
    encoder = byte_pairs.Encoder(tokenizer_json)
    latin = [chr(code) for code in range(256)]
    texts = ["".join(f"{a}{b}a{a} {b}1{b}{b}'s" for b in latin) for a in latin]
    for text in texts:
        assert encoder._words(text) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    encoder.encode(["kalumbation sorelating"])
    made = len(encoder.nothing_read.made)
    assert ids_of(encoder.encode(["kalumbating"])[0]) == tokenizer.encode("kalumbating", add_special_tokens=False).ids
    assert made <= len(encoder.nothing_read.made) <= made + len("ting")


def test_cut_ids_decode_to_replacement_characters(spark, encoder, tokenizer, tokenizer_json):
    first = ids_of(encoder.encode(["🙂"])[0])[:1]
    rows = spark.createDataFrame([(first,), ([],), (None,)], "ids array<int>")
    expected = tokenizer.decode(first, skip_special_tokens=False)
    assert [row.text for row in byte_pairs.decode_ids(rows, tokenizer_json).collect()] == [expected, "", None]


def rearranged_plainly(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if order % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_a_plain_version_and_read_back(docs, rows):
    rearranged = infilling.fill_in_middle(docs)
    found = [tuple(row) for row in rearranged.collect()]
    assert sorted(found, key=repr) == sorted((rearranged_plainly(*row) for row in rows), key=repr)
    assert {row[2] for row in found} == {"plain", "psm", "spm"}
    back = rearranged.select("doc_id", infilling.in_reading_order(F.col("output"), F.col("form")))
    assert sorted((tuple(row) for row in back.collect()), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)


def test_other_marks_and_shares(docs, rows):
    marks = ("[.", "(*", "$")
    rearranged = infilling.fill_in_middle(docs, seed=1, percent=100, suffix_first_percent=0, marks=marks)
    assert {row.form for row in rearranged.select("form").distinct().collect()} == {"plain", "psm"}
    back = rearranged.select("doc_id", infilling.in_reading_order(F.col("output"), F.col("form"), marks))
    assert sorted((tuple(row) for row in back.collect()), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)


def runs_plainly(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself one period further on, unless a smaller period fits it too."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, agrees in enumerate(same):
            if not agrees:
                length = at + period - start
                whole = words[start:start + length]
                if length >= max(6, 4 * period) and not any(whole[q:] == whole[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 3), min_size=1, max_size=9),
       st.integers(0, 8), st.lists(st.integers(0, 2), max_size=12))
def test_runs_equal_a_plain_version(before, phrase, times, after):
    words = [b"w%d" % number for number in before + phrase * times + after]
    assert [tuple(run) for run in periodic.text_runs(words).tolist()] == runs_plainly(words)


def test_texts_keep_one_copy_of_each_phrase(docs, rows):
    collapsed = periodic.collapse_runs(docs)
    found = {(row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.text) for row in collapsed.collect()}
    expected = set()
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_plainly(words)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        expected.add((doc_id, len(words), tuple(runs), " ".join(kept)))
    assert found == expected
    described = {row.doc_id: row for row in periodic.describe_runs(collapsed).where("doc_id is not null").collect()}
    strongest = described[MADE_UP.index("ab ab ab ab c c c c c c")]
    assert (strongest.n_runs, strongest.start, strongest.length, strongest.period, strongest.exponent_milli) == (1, 4, 6, 1, 6000)
    none = described[0]
    assert (none.n_runs, none.start, none.exponent_milli, none.runs_sha256) == (0, None, None, hashlib.sha256(b"").hexdigest())


def test_the_strongest_run_is_found_exactly(spark):
    runs = [(0, 40, 10), (50, 9, 2), (60, 9, 2), (70, 450_000_001, 100_000_000), (90, 450_000_000, 100_000_000)]
    rows = spark.createDataFrame([(runs,)], "runs array<struct<start: long, length: long, period: long>>")
    assert rows.select(periodic.strongest_run(F.col("runs")).alias("r")).first().r.start == 70


def test_empty_tables(spark, tokenizer_json):
    none = spark.createDataFrame([], SCHEMA)
    encoded = byte_pairs.encode_texts(none, tokenizer_json)
    for result in (encoded, byte_pairs.decode_ids(encoded, tokenizer_json), infilling.fill_in_middle(none),
                   periodic.describe_runs(periodic.collapse_runs(none))):
        assert result.count() == 0
