"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from pitwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, with_repeated
from pitwise.llm.line_dedup import drop_repeated_lines, rarest_keys, repeated_lines, worded_lines
from pitwise.llm.mixing import mix_plan, mix_sources
from pitwise.llm.neighbours import nearest_neighbours
from pitwise.llm.packing import pack_documents, plan_sequences
from pitwise.llm.shared import connected_components
from pitwise.llm.simhash_dedup import close_fingerprints, drop_near_duplicates, fingerprint_links, fingerprints, near_duplicate_groups, neighbouring_changes
from pitwise.llm.substring_dedup import drop_repeated_passages
from pitwise.llm.token_counts import count_tokens
from pitwise.llm.toxicity import SentenceScorer, drop_toxic, fit_toxicity, score_toxicity
from pitwise.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, size long, id string"


def prose(seed: int, words: int) -> str:
    """Made-up words, for tests only."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(k, text, None if k % 5 == 4 else f"s{k % 5}", 7, "x") for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    return [base, base + "\n", None, "", " \t", base.replace(" ", "  "), prose(2, 3), prose(3, 30_000), "<|endoftext|> a", "z" * 3000, prose(4, 60) + " " + base, base]


def test_exact_duplicates(spark, texts):
    rows = {r.doc_id: r for r in exact_duplicates(table(spark, texts)).collect()}
    keys = [re.sub("[\x20\x09-\x0d]", "", text or "") for text in texts]
    for k, key in enumerate(keys):
        group = [j for j, other in enumerate(keys) if other == key]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (keep, len(group), k == keep)
    docs = table(spark, texts)
    left = drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.keep_id for r in rows.values()})


def test_a_full_filter_changes_no_result(spark, texts):
    docs = table(spark, texts)
    assert sorted(exact_duplicates(docs, most_cells=1 << 16).collect()) == sorted(exact_duplicates(docs).collect())


@pytest.mark.parametrize("most_cells", [1 << 16, 1 << 30])
def test_few_unrepeated_rows_look_repeated(spark, most_cells):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id % 19000) hash")
    found = {r.id: r.repeated for r in with_repeated(rows, rows.select("hash"), most_cells).collect()}
    assert len(found) == 20_000
    assert all(found[k] and found[k + 19_000] for k in range(1000))
    assert sum(found[k] for k in range(1000, 19_000)) < 0.03 * 18_000


def test_several_filters_give_the_same_texts(spark, monkeypatch):
    monkeypatch.setattr("pitwise.llm.exact_dedup.ROW_CELLS", 1 << 12)
    docs = spark.range(60).selectExpr("id doc_id", "concat('text ', id % 40) text", "'x' hash", "'y' filter")
    assert sorted(exact_duplicates(docs, most_cells=1 << 16).collect()) == sorted(exact_duplicates(docs).collect())
    left = drop_exact_duplicates(docs, most_cells=1 << 16)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == list(range(40))


@pytest.mark.parametrize("most", [0, 3, 4])
def test_close_fingerprints_finds_every_pair_once(spark, most):
    rng = random.Random(most)
    values = {0, -1, -(1 << 63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(4):
            near = value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
            values.add(near - (1 << 64) if near >> 63 else near)
    found = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
    want = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most]
    assert sorted(map(tuple, found)) == sorted(want)


def components_by_brute_force(values, linked):
    """The smallest value that each can reach."""
    least, left = {}, set(values)
    for start in sorted(values):
        reached = [start] if start in left else []
        left.discard(start)
        for value in reached:
            least[value] = start
            near = {other for other in left if linked(value, other)}
            left -= near
            reached += near
    return least


@pytest.mark.parametrize("most, dense_from", [(0, 100), (1, 100), (3, 2), (4, 100)])
def test_links_connect_dense_clusters_without_all_pairs(spark, monkeypatch, most, dense_from):
    monkeypatch.setattr("pitwise.llm.simhash_dedup.DENSE", dense_from)
    rng = random.Random(most)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    base, spread = rng.getrandbits(64), rng.sample(range(64), 9)
    dense = [signed(base ^ sum(1 << bit for k, bit in enumerate(spread) if x >> k & 1)) for x in range(512)]
    values = set(dense + [signed(rng.getrandbits(64)) for _ in range(50)] + [signed(base ^ 0b1111 << k) for k in range(0, 60, 7)])
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= most
    assert all(close(a, b) for a, b in links) and len(links) < 16 * len(values)
    pairs = {frozenset(link) for link in links}
    found = components_by_brute_force(values, lambda a, b: frozenset((a, b)) in pairs)
    assert found == components_by_brute_force(values, close)


def test_no_table_of_fingerprints_passes_through_the_driver(spark, tmp_path):
    spark.range(100).selectExpr("id AS fingerprint", "0L AS component", "100 AS members").write.parquet(f"{tmp_path}/few")
    few = spark.read.parquet(f"{tmp_path}/few")
    for pairs in (close_fingerprints(few, 4), neighbouring_changes(few, 4), connected_components(few.selectExpr("fingerprint AS a", "fingerprint + 1 AS b"))):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_fingerprints_equal_their_definition(spark, texts):
    import xxhash

    found = {r.doc_id: r.fingerprint for r in fingerprints(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[k] & (2**64 - 1) == want


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    docs = table(spark, texts)
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert len({groups[k] for k in (0, 1, 5, 11)}) == 1 and groups[2] == groups[3] == groups[4]
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(groups.values())


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(60, 100)] + [(0, k) for k in range(1, 30)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    parent = {x: x for pair in links for x in pair}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in linked}


def test_mix_meets_targets_and_never_takes_a_document_too_often(spark):
    docs = table(spark, [prose(k, 5 + k % 40) if k % 50 else None for k in range(2000)])
    rows = mix_plan(docs).collect()
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    sources = {r.doc_id: r.source for r in docs.collect()}
    targets = {sources[r.doc_id]: (r.target, r.source_size) for r in rows}
    total = sum(r.size for r in rows)
    assert sum(target for target, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert sum(r.taken for r in rows if sources[r.doc_id] == source) == pytest.approx(target, abs=90)
    assert sorted(rows) == sorted(mix_plan(docs).collect())
    assert sum(len(r.text.split()) for r in mix_sources(docs).collect()) == sum(r.taken for r in rows)


def test_tokens_are_counted_and_packed_like_the_library(spark, texts, tokenizer_file):
    from tokenizers import Tokenizer

    ids = [x.ids for x in Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = table(spark, texts)
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer_file).collect()} == {k: len(x) for k, x in enumerate(ids)}
    pieces = pack_documents(docs, tokenizer_file, 2, 1024, with_ids=True).collect()
    for k, want in enumerate(ids):
        own = sorted((r for r in pieces if r.doc_id == k), key=lambda r: r.piece)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == [*want, 2]
        assert all(r.length == 1024 for r in own[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 1024


def test_planned_sequences_hold_every_piece():
    rng = random.Random(0)
    counts = {n: rng.randint(0, 300) for n in range(1, 129)}
    plan = plan_sequences(counts, 128)
    placed = dict.fromkeys(counts, 0)
    for bins, pieces in plan:
        assert sum(n * copies for n, copies in pieces) <= 128
        for n, copies in pieces:
            placed[n] += bins * copies
    assert placed == counts
    assert sum(bins for bins, _ in plan) <= 1.02 * sum(n * c for n, c in counts.items()) / 128 + 1


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    # made-up insults stand in for toxic words
    texts = [". ".join([prose(k, 8), prose(k + 999, 6) + (" zonkhead" if k % 4 == 0 else ""), prose(k + 5000, 9)]) for k in range(400)] + [None]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(401, None)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in score_toxicity(docs, weights).collect()}
    assert all((rows[k].score >= 0.7) == (k % 4 == 0) for k in range(300, 400)) and rows[400].score == 0
    start, end = rows[300].offending[0]
    assert len(rows[300].offending) == 1 and "zonkhead" in texts[300][start:end]
    assert {r.doc_id for r in drop_toxic(docs, weights).collect()} == {k for k in range(401) if k % 4 or k == 400}
    assert fit_toxicity(docs, labels.where("toxic = 0")) == {}


def test_length_alone_makes_no_text_toxic():
    # a made-up insult and a made-up faint one
    scorer = SentenceScorer({"zonkhead$": 14.0, "meh$": 1.0})
    numbers = "12.5\n" * 100_000
    assert scorer.score(numbers) == (0, [])
    assert scorer.score("meh. " + numbers)[0] < 1e-4
    assert scorer.score(numbers + "zonkhead")[0] > 0.7


def test_passages_of_earlier_documents_are_removed(spark, texts):
    rng = random.Random(9)
    shared = [prose(50 + k, 30).split() for k in range(4)]
    more = [" ".join(prose(k, rng.randint(0, 9)).split() + shared[rng.randint(0, 3)] + shared[rng.randint(0, 3)] + ["x"] * rng.randint(0, 60)) for k in range(40)]
    texts = texts + more
    words = [(text or "").encode().split() for text in texts]
    seen = {}
    for k, doc in enumerate(words):
        for at in range(len(doc) - 49):
            seen.setdefault(tuple(doc[at : at + 50]), k)
    got = {r.doc_id: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    for k, doc in enumerate(words):
        keep = [True] * len(doc)
        for at in range(len(doc) - 49):
            if seen[tuple(doc[at : at + 50])] < k:
                keep[at : at + 50] = [False] * 50
        assert got[k].text == b" ".join(word for word, kept in zip(doc, keep) if kept).decode()
        assert (got[k].n_words, got[k].n_removed) == (len(doc), keep.count(False))


def test_repeated_and_nearly_repeated_lines_stay_once(spark):
    line = prose(7, 60)
    docs = table(spark, [f"{line}\n\n{prose(8, 9)}", f"--\n{line.upper()}!\nnew {prose(9, 9)}", None, "", f"{line}\n{line}"])
    rows = {r.doc_id: r for r in repeated_lines(docs).collect()}
    assert [rows[k].removed_lines for k in range(5)] == [[], [1], [], [], [0, 1]]
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left[1] == f"--\nnew {prose(9, 9)}" and left[2] is None and left[4] == ""


def test_lines_of_different_texts_with_one_id(spark):
    shared, own = prose(31, 12), [prose(seed, 12) for seed in (32, 33, 34)]
    rows = [(1, f"{own[0]}\n{shared}"), (2, f"{shared}\n{own[1]}"), (2, f"{own[2]}\n!"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.n_lines, r.removed_lines) for r in repeated_lines(docs).collect()) == [(1, 2, []), (2, 0, []), (2, 2, []), (2, 2, [0])]
    assert {r.text for r in drop_repeated_lines(docs).collect()} == {rows[0][1], own[1], rows[2][1], None}


def word_edits(a, b):
    """Words to change, add or leave out to turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_reworded_lines_of_all_lengths_are_found(spark, similarity):
    rng = random.Random(11)
    common = prose(12, 12).split()
    lines = []
    for size in [1, 2, 3, 4, 5, 6, 9, 10, 11, 14, 15, 20, 50, 100] * 2:
        base = [rng.choice(common) if rng.random() < 0.4 else word for word in prose(rng.random(), size).split()]
        lines.append(base)
        for share in (1 - similarity, 1 - similarity, 1.3 * (1 - similarity)):
            line = list(base)
            for _ in range(int(share * size + 1e-9)):
                at, kind = rng.randrange(len(line)), rng.randrange(4)
                line[at : at + 1] = [[], [line[at], rng.choice(common)], ["new"], ["newer"]][kind] or ([] if len(line) > 1 else line)
            lines.append(line)
    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            if word_edits(lines[a], lines[b]) <= int((1 - similarity) * max(len(lines[a]), len(lines[b])) + 1e-9):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if x == old else x for x in group]
    got = {r.doc_id: r.removed_lines for r in repeated_lines(table(spark, map(" ".join, lines)), similarity).collect()}
    assert got == {k: [] if group[k] == k else [0] for k in range(len(lines))}


def test_lines_with_a_frequent_pair_of_words_are_told_apart_by_rarer_pairs(spark):
    # 40 pairs of words stand in 150 lines each; every other pair has one word that is nearly unique
    texts = [" ".join(f"the w{4 * k + j}" for j in range(4)) + f" a{k % 40} b{k % 40}" for k in range(6000)]
    lines = worded_lines(spark.createDataFrame([(k, 0, text) for k, text in enumerate(texts)], "id long, key long, text string"))
    groups = rarest_keys(lines.select("line", "letters"), 0.8).groupBy("key").count()
    pairs = groups.selectExpr("sum(count * (count - 1) div 2) AS pairs").first().pairs
    assert pairs < 40 * 150 * 149 // 2 // 4


def test_near_copies_are_found_beside_a_reordering_of_their_words(spark):
    words = prose(13, 20).split()
    lines = [words[::-1], words, [words[1], words[0], *words[2:]]]
    rows = {r.doc_id: r.removed_lines for r in repeated_lines(table(spark, map(" ".join, lines))).collect()}
    assert rows == {0: [], 1: [], 2: [0]}


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("com", "/de/", "block")]
    urls = ["http://a.org/x", "https://B.org/xy?q=/", "http://c.b.org/y", "http://ab.org/x", "http://d.com/de/1#t", "http://d.com/de", "http://org", "nothing", None, "", "://com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    none = (None, "allow")
    want = [("org/", "allow"), ("b.org/x", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"), none, none, none, none, none, ("com/de/", "block")]
    assert [got[k] for k in range(len(urls))] == want


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(0)
    values = rng.standard_normal((1500, 12)).astype("f4")
    values[100:130] = values[99]  # ties
    rows = [(k, row.tolist()) for k, row in enumerate(values)]
    rows += [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    hits = total = 0
    for query in range(0, 1500, 20):
        scores = (values.astype("f8") * values[query].astype("f8")).sum(1)
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:10]
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r.score for r in found] == pytest.approx([scores[r.vec_id] for r in found])
        hits, total = hits + len({r.vec_id for r in found} & set(order)), total + 10
    assert hits / total >= 0.9 and {r.query_id for r in got} == set(range(0, 1500, 20))


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    docs = spark.createDataFrame([], SCHEMA)
    jobs = [exact_duplicates, drop_exact_duplicates, near_duplicate_groups, mix_plan, mix_sources, drop_repeated_passages, repeated_lines]
    for job in jobs:
        assert job(docs).collect() == []
    assert count_tokens(docs, tokenizer_file).collect() == [] == pack_documents(docs, tokenizer_file, 2).collect()
    assert score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect() == []
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [("org", "/", "block")]).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).collect() == []


def test_different_texts_with_one_id_are_told_apart(spark):
    """Each operator treats rows by their own text or vector when two share an id."""
    passage, other = " ".join(f"word{k}" for k in range(200)), " ".join(f"term{k}" for k in range(300))
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, "short text here"), (2, other)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()) == [(3, 0), (200, 0), (200, 200), (300, 0)]
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted([passage, "short text here", other])

    vectors = spark.createDataFrame([(20, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [0.9, 0.5])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 20"), k=2, probe_share=1.0).collect()
    assert sorted((r.rank, r.vec_id, round(r.score, 6)) for r in found) == [(1, 3, 0.5), (1, 3, 0.9), (2, 20, 0.0), (2, 20, 0.0)]


def test_long_chains_need_few_passes(spark, monkeypatch):
    from pitwise.llm import shared

    steps, store = [], shared.stored
    monkeypatch.setattr(shared, "stored", lambda df, step: (steps.append(step), store(df, step))[1])
    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    assert {(row.node, row.component) for row in connected_components(chain).collect()} == {(k, 0) for k in range(1001)}
    assert steps.count("pointers") < 20
