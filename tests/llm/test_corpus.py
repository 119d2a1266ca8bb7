"""The training-text operators against brute force, exact round trips and held-out labels.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskdesk.llm import exact_dedup, language, mixing, neighbours, packing, passages, simhash, templates, token_files, toxicity
from riskdesk.llm.tokens import Encoder, default_tokenizer
from riskdesk.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, pick double"
WORDS = "river stone cloud market window garden paper silver moment letter engine forest winter bridge candle".split()


def sentence(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Nulls, blanks, ties, repeated rows, a very long text, and columns whose names the operators use themselves."""
    texts = [None, "", " \n\t", "one", "One  two", "One two", "12 34", sentence(1, 60), sentence(1, 60), sentence(2, 30_000),
             sentence(3, 80) + " <|endoftext|> it's odd\r\n\n  end "] + [sentence(i, 120) for i in range(20, 40)]
    found = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 3}", None, i, "x", 0.5) for i, t in enumerate(texts)]
    return [*found, found[7], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, rows):
    squeeze = lambda t: "".join((t or "").split())
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(squeeze(text.replace(" ", "_") if text else text), []).append((-len(text or ""), i is None, i))
    keep = {m[2]: (min(g)[2], len(g)) for g in groups.values() for m in g}
    assert all((r.keep_id, r.group_size) == keep[r.doc_id] and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_near_duplicates_match_all_pairs(spark):
    base = 0x0F0F_1234_5678_9ABC
    chosen = random.Random(5)
    prints = {base ^ sum({1 << chosen.randrange(63) for _ in range(k)}) for k in (0, 1, 2, 3, 4) for _ in range(60)}
    prints = sorted(prints | {chosen.getrandbits(62) for _ in range(200)})
    from riskdesk.llm.graph import connected_components

    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert all(found.get(p, p) == root(p) for p in prints)


def test_near_duplicates_of_odd_rows(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint == "0" * 16 and found[2].component_id == 0
    assert found[8].component_id == 7
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 7").count() == 1


def test_one_of_each_group_without_unique_ids(spark):
    made = [(None, sentence(i, 90)) for i in range(4)] + [(7, sentence(i, 90)) for i in range(10, 13)]
    made += [(7, sentence(12, 90)), (3, sentence(11, 90)), (None, sentence(11, 90))]
    kept = simhash.one_of_each_group(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*made[:5], made[6], made[8]], key=str)


def test_mix_meets_targets(docs, rows):
    found = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r["size"] for r in found)
    taken, target = {}, {}
    for r in found:
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in found)) < 1e-6
    mixed = mixing.mixed_documents(docs, mixing.cycled_weights(docs))
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == sum(taken.values())


def test_encoder_equals_the_tokenizer():
    encode, chosen = Encoder(default_tokenizer()), random.Random(2)
    parts = [*" \n\t.,'abé日1½-\x1c ", "<|endoftext|>", "  ", "'s", " word", "end.\n"]
    for _ in range(3000):
        text = "".join(chosen.choice(parts) for _ in range(chosen.randrange(15)))
        assert encode.encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, rows):
    encode = Encoder(default_tokenizer())
    parts = token_files.write_tokens(docs, new_work_dir(spark, "tokens"), default_tokenizer(), end_id=2, length=64)
    position = 0
    found = sorted(token_files.read_documents(parts).collect(), key=lambda r: r.start)
    for row, (_, text) in zip(found, sorted(((r[0] is not None, r[0] or 0), r[1]) for r in rows)):
        ids = np.append(encode.encode(text), 2).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (position, len(ids), zlib.crc32(ids.tobytes()))
        position += len(ids)
    ids, mask = token_files.PartReader(parts.first().path).sequence(0)
    assert len(ids) == len(mask) == 64


def test_chosen_ends_are_the_cheapest():
    chosen, size = random.Random(4), 16
    padding = lambda n: 0 if n & (n - 1) == 0 else size - n
    for _ in range(200):
        ends = np.cumsum([chosen.randint(1, size) for _ in range(chosen.randint(1, 30))])
        costs, at = np.array([chosen.choice([0.0, 2.0, 5.0]) for _ in ends]), [0, *ends.tolist()]
        best = [0.0]
        for j in range(1, len(at)):
            best.append(min(best[i] + padding(at[j] - at[i]) + costs[j - 1] for i in range(j) if at[j] - at[i] <= size))
        picked = packing.choose_ends(ends, costs, size)
        paid = sum(padding(b - a) + costs[at.index(b) - 1] for a, b in zip([0, *picked], picked))
        assert paid == pytest.approx(best[-1])


def test_packing_keeps_every_token(docs, rows):
    found = packing.pack_documents(docs, default_tokenizer(), keep_ids=True).toPandas()
    assert found.length.sum() == sum(len(Encoder(default_tokenizer()).encode(r[1])) + 1 for r in rows)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 1024
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(found.ids, found.ids_crc32))


def test_language_on_held_out_rows(spark):
    tongues = {"aa": "ka lo mi ta re su", "bb": "xe qu zy vo wi jy"}
    chosen = random.Random(8)
    made = [(i, " ".join("".join(chosen.choices(w.split(), k=3)) for _ in range(8)), lang)
            for i, (lang, w) in enumerate(list(tongues.items()) * 150)]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(table).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made if found[i].held_out)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))


def test_toxicity_on_held_out_rows(spark):
    insults = ["you idiot", "pathetic loser", "grumpox", "grumpoy"]
    made = [(i, sentence(i, 40) + (" " + insults[i % 4] + " " + insults[(i + 5) % 4] if i % 5 == 0 else "")) for i in range(1200)]
    table = spark.createDataFrame([*made, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in made] + [(3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(table, labels).collect()}
    right = [found[i].predicted == int(i % 5 == 0) for i, _ in made if found[i].held_out]
    assert np.mean(right) > 0.97 and found[5000].score == found[5001].score and found[5000].predicted == 0


def test_recurring_templates_go_except_for_the_first(spark):
    made = [(i, f"{sentence(i, 12)}\nPrinted by office number {i} on paper\n{sentence(i + 500, 9)}", 0) for i in range(30)]
    found = {r.doc_id: r for r in templates.drop_recurring_lines(
        spark.createDataFrame([*made, (40, None, 1), (41, "", 1)], "doc_id long, text string, n_chars long")).collect()}
    assert len(found) == 32 and "Printed by" in found[0].text and found[40].text is None
    assert all(found[i].text == f"{sentence(i, 12)}\n{sentence(i + 500, 9)}" for i in range(1, 30))


def test_templates_are_counted_by_document(spark):
    numbered = lambda d, n: "\n".join(f"Question number {i} asks about paper" for i in range(d, d + n))
    few = [(i, numbered(8 * i, 8)) for i in range(2)]
    assert sorted(map(tuple, templates.drop_recurring_lines(spark.createDataFrame(few, "doc_id long, text string")).collect())) == few
    many = [(i, numbered(3 * i, 3)) for i in range(templates.LEAST_DOCUMENTS)]
    found = dict(map(tuple, templates.drop_recurring_lines(spark.createDataFrame(many, "doc_id long, text string")).collect()))
    assert found == {i: text if i == 0 else "" for i, text in many}
    assert {r.documents for r in templates.recurring_lines(spark.createDataFrame(many, "doc_id long, text string")).collect()} == {len(many)}


def test_short_recurring_lines_go_too(spark):
    made = [(i, f"{sentence(i, 12)}\n\nAll rights reserved.\nMenu\nPage {i}\n\n{sentence(i + 500, 2)}") for i in range(30)]
    found = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found[0] == made[0][1]
    assert all(found[i] == f"{sentence(i, 12)}\n\n\n{sentence(i + 500, 2)}" for i in range(1, 30))


def test_repeated_passages(spark):
    passage, short = sentence(77, 55), sentence(78, 45)
    made = [(i, f"{sentence(100 + i, 30 + i)} {passage if i < 3 else short if i < 6 else ''} {sentence(200 + i, 40)}") for i in range(12)]
    found = {r.doc_id: (r.start_word, r.n_words) for r in passages.repeated_passages(
        spark.createDataFrame([*made, (20, None), (21, "")], "doc_id long, text string")).collect()}
    assert found.keys() == {0, 1, 2} and all(found[i][0] == 30 + i and found[i][1] == 55 for i in found)


def passages_by_brute_force(docs, least):
    seen = {}
    for i, text in docs:
        words = (text or "").split()
        for at in range(len(words) - least + 1):
            seen.setdefault(tuple(words[at:at + least]), set()).add(i)
    found = []
    for i, text in docs:
        words, stretch = (text or "").split(), None
        for at in range(len(words) - least + 1):
            if len(seen[tuple(words[at:at + least])]) > 1:
                if stretch and at <= stretch[1]:
                    stretch[1] = at + least
                else:
                    stretch = [at, at + least]
                    found.append((i, stretch))
    return sorted((i, a, b - a) for i, (a, b) in found)


@pytest.mark.parametrize("block, seen", [(100_000, 32), (40, 32), (100_000, 1)], ids=["whole", "cut", "dealt"])
def test_passages_equal_brute_force(spark, monkeypatch, block, seen):
    # Neighbours left and right that belong to different documents must not add up, and a common lead-in must not hide a passage.
    chosen, made = random.Random(12), []
    for i in range(60):
        left, core, right = sentence(5000 + i, 25), sentence(6000 + i, 22), sentence(7000 + i, 25)
        made += [f"{left} {core} {right}", f"{left} {core} {sentence(8000 + i, 25)}", f"{sentence(9000 + i, 25)} {core} {right}"]
    lead = sentence(1, 45)
    made += [f"{sentence(100 + i, 3)} {lead} {sentence(300 + i // 2, 10)} {sentence(500 + i, 20)}" for i in range(200)]
    long = sentence(2, 300).split()
    made += [" ".join(long[a:a + chosen.randint(45, 120)]) + " " + sentence(700 + a, 20) for a in chosen.sample(range(180), 30)]
    docs = list(enumerate(made))
    monkeypatch.setattr(passages, "LARGEST_BLOCK", block)
    monkeypatch.setattr(passages, "COMMON_SEEN", seen)
    monkeypatch.setattr(passages, "COMMON_SHARE", 64 if seen > 1 else 1)
    monkeypatch.setattr(passages, "COMMON_PORTION", 2000 if seen > 1 else 3)
    found = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word, r.n_words) for r in found) == passages_by_brute_force(docs, 50)


def test_passages_after_a_quote_of_their_own(spark):
    made = []
    for i in range(0, 40, 2):
        words = sentence(900 + i, 55)
        quote = " ".join(words.split()[:45])
        made += [(i, f"{sentence(i, 30)} {quote} {sentence(i + 300, 30)} {words} {sentence(i + 600, 30)}"),
                 (i + 1, f"{sentence(i + 1, 30)} {words} {sentence(i + 301, 30)}")]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))
    assert all(r.start_word <= (30 if r.doc_id % 2 else 105) and r.start_word + r.n_words >= (85 if r.doc_id % 2 else 160) for r in found)


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(3).standard_normal((400, 16)).astype(np.float32)
    vectors[50:70] = vectors[50]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, near in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(near.vec_id) & set(np.lexsort((np.arange(400), -score.round(12)))[:5]))
        assert near.sort_values("rank").score.to_numpy() == pytest.approx(score[near.sort_values("rank").vec_id])
    assert found.query_id.nunique() == 8 and hits >= 0.9 * 40


def test_nearest_neighbours_in_a_larger_table(spark):
    vectors = np.random.default_rng(6).standard_normal((10_000, 64))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(10_000), "embedding": list(vectors)}), "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit[::100] @ unit.T
    near[np.arange(100), np.arange(0, 10_000, 100)] = -2
    assert found.vec_id.to_numpy().reshape(100, 5).tolist() == np.argsort(-near, axis=1)[:, :5].tolist()


def test_empty_tables(spark, docs):
    none, tokenizer = docs.limit(0), default_tokenizer()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), mixing.mix_sources(none, mixing.cycled_weights(none)),
                   token_files.round_trip(spark, none, new_work_dir(spark, "tokens"), tokenizer, 2), packing.pack_documents(none, tokenizer),
                   language.identify_languages(none), toxicity.score_documents(none, labels), templates.drop_recurring_lines(none),
                   passages.repeated_passages(none), neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0)):
        assert result.count() == 0
