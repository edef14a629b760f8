"""Near duplicates, repeated passages, benchmark leaks, page languages and the pipeline, on made-up texts."""

import collections
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from texts import odd_texts, prose

from planwise.llm import contamination, near_duplicates, page_language, repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, lower=False):
    words = WORD.findall((text or "").lower() if lower else text or "")
    return collections.Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def edited(text, seed, changes):
    """The text with some words replaced."""
    words = text.split(" ")
    for at in np.random.default_rng(seed).choice(len(words), changes, replace=False):
        words[at] = f"other{seed}x{at}"
    return " ".join(words)


def test_classes_are_the_components_of_all_similar_pairs(documents):
    base = prose(50, 150)
    texts = [*odd_texts(), *[edited(base, k, k % 7) for k in range(60)], *[prose(60 + k, 40 + 9 * k) for k in range(20)]]
    texts.append(prose(61, 49) + " and a few words more")
    rows = [*enumerate(texts), (None, prose(99, 60)), (3, prose(98, 60))]
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    sets = [shingles(t) for _, t in rows]
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] or "") == (rows[b][1] or "") or similarity(sets[a], sets[b]) >= near_duplicates.SIMILARITY:
                root[max(top(a), top(b))] = min(top(a), top(b))
    groups = collections.defaultdict(list)
    for k, (i, _) in enumerate(rows):
        groups[top(k)].append(i)
    expected = collections.Counter((i, min((x for x in g if x is not None), default=None)) for g in groups.values() for i in g)
    docs = documents(rows)
    assert collections.Counter(map(tuple, near_duplicates.near_duplicate_classes(docs).collect())) == expected
    assert near_duplicates.one_of_each(docs).count() == len(groups)


def test_blocks_find_the_same_links_as_one_bucket(monkeypatch, documents):
    base = prose(51, 120)
    docs = documents([(k, edited(base, k, 1 + k % 4)) for k in range(80)])
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXT", 4_000)
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()} == whole


def test_signatures_agree_as_often_as_texts_are_similar():
    base = prose(52, 400)
    texts = pa.array([base, edited(base, 1, 8), prose(53, 300), "", None])
    keys, weights = near_duplicates.weighted_shingles(texts)
    signed = near_duplicates.signatures(keys, weights, 5, places=2048)
    sets = [shingles(t) for t in texts.to_pylist()]
    assert (signed[0] == signed[1]).mean() == pytest.approx(similarity(sets[0], sets[1]), abs=0.05)
    assert (signed[0] == signed[2]).mean() < 0.01 and not signed[3:].any()


def test_repeated_passages_stay_once(spark, documents):
    shared = prose(70, 90)
    rows = [(k, f"{prose(200 + k, 60)} {shared} {prose(300 + k, 60)}") for k in range(6)]
    rows += [(10, prose(400, 200)), (11, None), (12, ""), (13, rows[0][1])]
    got = {r["doc_id"]: r for r in repeated_lines.without_repeated_lines(documents(rows)).collect()}
    assert [got[k]["text"] for k in (0, 10, 11, 12, 13)] == [rows[0][1], rows[6][1], None, "", ""]
    middle = " ".join(WORD.findall(shared)[15:-15])
    for k in range(1, 6):
        left = " ".join(WORD.findall(got[k]["text"]))
        assert middle not in left and len(WORD.findall(left)) < 160
        assert " ".join(WORD.findall(prose(200 + k, 60))[:50]) in left
        assert " ".join(WORD.findall(prose(300 + k, 60))[10:]) in left


def test_short_passages_are_found_wherever_they_stand(documents):
    shared = [prose(2000 + k, 55) for k in range(40)]
    rows = [(k + 100 * n, f"{prose(3000 + k + 100 * n, 50)} {text} {prose(4000 + k + 100 * n, 50)}") for k, text in enumerate(shared) for n in range(2)]
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(documents(rows)).collect()}
    for k, text in enumerate(shared):
        middle = " ".join(WORD.findall(text)[15:-15])
        assert middle in " ".join(WORD.findall(got[k])) and middle not in " ".join(WORD.findall(got[k + 100]))


def test_chunks_stay_whole_in_the_document_that_keeps_them(documents):
    a, b, c = (prose(7000 + k, 60).replace("\n", " ") + "\n" for k in range(3))
    texts = {1: b + c, 2: a + b + c, 3: a + b, 4: prose(7010, 60) + "\n" + c}
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(documents(texts.items())).collect()}
    assert got[1] == texts[1] and got[2].startswith(a) and got[3] == ""

    def chunks(text):
        lines = repeated_lines.Lines(pa.array([text]))
        return {lines.content(k, lines.until[k]) for k in np.flatnonzero(lines.hashes())}

    left = [repeated_lines.Lines(pa.array([t])).flat for t in got.values()]
    met = collections.Counter(chunk for t in texts.values() for chunk in chunks(t))
    repeated = [chunk for chunk, n in met.items() if n > 1]
    assert len(repeated) > 10 and all(any(chunk in text for text in left) for chunk in repeated)


def test_common_passages_are_cut_alike():
    shared = prose(7100, 80)
    texts = [f"{prose(7200 + k, 20 + k)}\n{shared}\n{prose(7300 + k, 30)}" for k in range(30)]
    inside = repeated_lines.Lines(pa.array([shared])).flat
    found = []
    for text in texts:
        lines = repeated_lines.Lines(pa.array([text]))
        found.append({c for c in (lines.content(k, lines.until[k]) for k in np.flatnonzero(lines.hashes())) if c in inside})
    common = set.intersection(*found)
    # only chunks at the two edges may depend on what stands around the passage
    assert len(common) >= 4 and all(len(f - common) <= 2 for f in found)


def test_leaks_are_those_of_all_windows(spark, documents):
    items = [(k, prose(500 + k, 14 + 5 * k)) for k in range(8)] + [(8, None), (9, "three short words")]
    rows = [(k, f"{prose(600 + k, 30 + k)} {t.upper() if k % 2 else t} {prose(700 + k, 40)}") for k, t in items[:8]]
    rows += [(20, edited(items[7][1], 3, 1)), (21, prose(800, 300)), (22, None), (23, " ".join(items[6][1].split()[:20])), (0, rows[0][1])]
    expected = collections.Counter()
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        for item, known in items:
            n = len(WORD.findall(known or ""))
            windows = [" ".join(words[s : s + n]) for s in range(max(len(words) - n, 0) + 1)] if n >= 5 else []
            expected[i, item] += any(similarity(shingles(w), shingles(known, lower=True)) >= 0.8 for w in windows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(rows)
    found = collections.Counter((r["doc_id"], r["item_id"]) for r in contamination.benchmark_leaks(docs, benchmark).collect())
    assert found == +expected and len(found) >= 8
    assert {r["doc_id"] for r in contamination.without_leaks(docs, benchmark).collect()} == {i for i, _ in rows} - {i for i, _ in found}


def test_items_without_their_last_words_are_found(spark):
    items = [(k, " ".join(WORD.findall(prose(5000 + k, 40)))) for k in range(150)]
    passages = [(" ".join([*t.split()[:36], *prose(6000 + k, 4).split()]),) for k, t in items]
    known = spark.createDataFrame(items, "item_id long, text string").selectExpr("item_id", "split(text, ' ') as item")
    found = contamination.similar_items(spark.createDataFrame(passages, "passage string"), known).collect()
    assert sorted(r["item_id"] for r in found) == list(range(150))


def test_languages_of_pages_from_all_evidence(spark):
    # Two invented languages with syllables of their own.
    sounds = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sun", "da", "vel", "oz"]}
    texts = spark.createDataFrame([(prose(k, 80, s), lang) for lang, s in sounds.items() for k in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    pages = [(f"{lang}{k}", f"http://site{k % 3}.example.{lang}/p", f"<html lang='{lang}'><p>{prose(100 + k, 40, s)}</p></html>") for lang, s in sounds.items() for k in range(30)]
    pages += [("aa-wrong", "http://site1.example.aa/x", f"<html lang='bb'><p>{prose(7, 60, sounds['aa'])}</p>"), ("bb-bare", "http://site1.example.bb/y", "<html></html>"), ("none", None, None), ("odd", "::not an address", "")]
    got = {r["page_id"]: r for r in page_language.identify_languages(spark.createDataFrame(pages, "page_id string, url string, html string"), texts).collect()}
    assert len(got) == len(pages) and all(0.5 <= r["probability"] <= 1 for r in got.values())
    assert all(r["lang"] == i[:2] for i, r in got.items() if i not in ("none", "odd"))


def test_pipeline_keeps_clean_documents_and_the_columns(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
    result = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in result}
    assert set(range(100, 400)) <= kept and not kept & set(range(400, 500))
    assert all(r["decodes"] and 4 * r["n_tokens"] == len(r["ids"]) for r in result)


def test_other_columns_may_have_any_name(spark, documents):
    rows = [(k, prose(k // 2, 80)) for k in range(10)]
    extra = documents(rows).selectExpr("*", "1 as band", "2 as node", "3 as digest", "4 as words", "5 as key", "6 as chunk", "7 as text_hash", "'y' as passages")
    benchmark = spark.createDataFrame([(1, prose(3, 80), 0)], "item_id long, text string, size int")
    assert near_duplicates.one_of_each(extra).columns == extra.columns
    assert near_duplicates.one_of_each(extra).count() == 5
    assert repeated_lines.without_repeated_lines(extra).where("removed_lines > 0").count() == 5
    assert contamination.without_leaks(extra, benchmark).count() == 8
