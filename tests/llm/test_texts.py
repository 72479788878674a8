"""Operators on texts, against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import bpe, chat, decontaminate, minhash, passages, quality, runindex, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, id long, score double, component string"   # with names the operators use themselves


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    words = base.split()
    near = " ".join(["changed" if i in (50, 200) else w for i, w in enumerate(words)])
    shared = " ".join(words[100:180])
    return [None, "", " ", "one", "ONE", "two words", base, base, near, prose(2, 60) + " " + shared + " " + prose(3, 60),
            "ab" * 400, prose(4, 3000), "é𝄞 ñ\n\tx" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def sets(texts, length):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    return found


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, length, percent):
    own, groups = sets(texts, length), list(range(len(texts)))
    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, length, percent).collect()}
    assert got == {i: (len(own[i]), groups[i]) for i in range(len(texts))}


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BUCKET_ROWS", 10)
    monkeypatch.setattr(minhash, "FAMILY_SHINGLES", 2000)
    words = prose(5, 200).split()
    rows = [(i, " ".join([*words[:i * 4], f"w{i}", *words[i * 4 + 1:]])) for i in range(40)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


@pytest.mark.parametrize("length", [64, 200])
def test_repeated_strings_equal_brute_force(docs, texts, length):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    for row in runindex.remove_repeated_strings(docs, length).collect():
        text = data[row.doc_id]
        covered = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert {j for s in row.spans for j in range(s.start, s.stop)} == covered
        assert bytes(row.kept) == bytes(b for j, b in enumerate(text) if j not in covered)


def test_strings_around_a_common_line_are_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(runindex, "INDEXED", 2000)                                # the line's segments fill several blocks
    line, shared = prose(6, 30)[:84], prose(7, 60)
    rows = [(i, f"{prose(100 + i, 40)} {line} {shared if i in (3, 30) else prose(200 + i, 40)}") for i in range(80)]
    cut = runindex.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    left = {r.doc_id: [rows[r.doc_id][1][s.start:s.stop].strip() for s in r.spans] for r in cut}
    assert left == {i: [f"{line} {shared}"] if i in (3, 30) else [] for i in range(80)}


def test_passages_are_found_and_cut_after_their_first_document(docs, texts):
    found = {r.doc_id: r.passages for r in passages.find_passages(docs).collect()}
    assert {7, 8, 9} == set(found)
    assert 75 <= found[9][0].n_words <= 84 and found[9][0].first_doc_id == 6
    cut = {r.doc_id: r.text for r in passages.remove_passages(docs).collect()}
    assert cut[6] == texts[6] and cut[7] == "" and len(cut[9].split()) < 125 and cut[0] is None


def test_passages_that_the_first_documents_have_in_parts(spark):
    shared = prose(60, 60).split()
    parts = [shared[:35], shared[25:], shared, shared]
    rows = [(i, " ".join([prose(70 + i, 50), *part, prose(80 + i, 50)])) for i, part in enumerate(parts, 1)]
    found = {r.doc_id: r.passages for r in passages.find_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {4} and [p.first_doc_id for p in found[4]] == [3] and found[4][0].n_words >= 60


def test_repeated_rows_and_clashing_names_change_no_passages(spark):
    shared = prose(90, 60)
    rows = [(1, f"{prose(91, 50)} {shared}", "x"), (2, f"{prose(92, 50)} {shared} {prose(93, 50)}", "y")]
    once, twice = (spark.createDataFrame(r, "doc_id long, text string, passages string") for r in (rows, rows * 2))
    found = [{r.doc_id: r.passages for r in passages.find_passages(table).collect()} for table in (once, twice)]
    assert found[0] == found[1] and set(found[0]) == {2}
    cut = sorted(tuple(r) for r in passages.remove_passages(twice).collect())
    assert cut == sorted(2 * [rows[0], (2, f"{prose(92, 50)}  {prose(93, 50)}", "y")])


def test_passages_that_repeat_themselves(spark):
    # The first document has each phrase for a few words only; the second has the long stretches first.
    phrases = ["again", "on and on", "one two three four five six seven", " ".join(f"w{i}" for i in range(13))]
    rows = [(0, " ".join(" ".join((p.split() * 12)[:15]) for p in phrases))]
    for number, phrase in enumerate(phrases):
        words = (phrase.split() * 300)[:300]
        rows += [(10 * number + 1, prose(number + 20, 50) + " " + " ".join(words)),
                 (10 * number + 2, " ".join(words[:230]) + " " + prose(number + 40, 50)), (10 * number + 3, " ".join(words[:45]))]
    cut = {r.doc_id: len(r.text.split()) for r in passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number in range(len(phrases)):
        assert cut[10 * number + 1] == 350 and cut[10 * number + 2] <= 53 and cut[10 * number + 3] <= 3, (number, cut)


def test_round_trip_equals_the_library(docs, texts):
    path = bpe.default_vocabulary()
    ranks = {token: rank for rank, token in bpe.merge_replay(path).tokens.items()}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode(docs).collect():
        assert row.token_ids == known.encode_ordinary(texts[row.doc_id] or "")
    for row in bpe.round_trip(docs).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_fingerprints(docs, texts):
    got = {r.doc_id: r.text_fingerprint for r in simhash.fingerprints(docs).collect()}
    assert got[6] == got[7] and got[3] == got[4] and got[0] == got[1] == "0" * 32
    table = docs.sparkSession.createDataFrame([(p,) for p in got.values()], "fingerprint string")
    near = {(r["query"], r.found) for r in simhash.near(table, table, radius=12, blocks=16).collect()}
    bits = {p: int(p, 16) for p in got.values()}
    assert near == {(a, b) for a in bits for b in bits if (bits[a] ^ bits[b]).bit_count() <= 12}


def test_shards(docs, texts):
    sized = docs.select("doc_id", sharding.text_size(F.col("text")).alias("size"))
    rows = sorted(sharding.assign_shards(sized, 3, "doc_id", "size").collect(), key=lambda r: r.doc_id)
    assert [r["size"] for r in rows] == [8 + len((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))


def test_earlier_shards_are_replaced(spark):
    rows = spark.createDataFrame([(i, 10, "old", "old") for i in range(6)], "doc_id long, size long, shard string, slot string")
    got = sharding.assign_shards(rows, 2, "doc_id", "size")
    assert got.columns == ["doc_id", "size", "shard", "slot"]
    assert {(r.doc_id, r.shard, r.slot) for r in got.collect()} == {(i, i // 3, i % 3) for i in range(6)}


def test_benchmark_items_with_other_names_and_numbers(spark):
    item = "At the market, Anna buys 12 apples and later Anna gives 5 apples to her brother before going home."
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "too short")], "item_id long, text string")
    rows = [(1, "Intro text. " + item + " More text."), (2, item.replace("Anna", "Berta").replace("12", "31")),
            (3, item.replace("Anna gives", "Carl gives")), (4, prose(9, 80)), (5, None), (6, ""), (7, "Too short!")]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(1, 1), (2, 1), (7, 4)}     # in document 3 one name became two


def found_items(spark, item, texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontaminate.find_items(docs, items).collect()}


def test_benchmark_items_whose_sentences_begin_with_a_name(spark):
    item = "Anna has 3 apples. Anna buys 4 more. How many apples does Anna have?"
    smith = item.replace("Anna", "Anna Smith")
    texts = [item, item.replace("Anna", "Berta"), "Learn How to count. " + item.replace("Anna", "Berta"), item.lower(),
             item.replace("Anna buys", "Carl buys").replace("does Anna", "does Dora")]
    assert found_items(spark, item, texts) == {0, 1, 2, 3}
    assert found_items(spark, smith, [smith, smith.replace("Anna Smith", "Berta Jones"), "So " + smith.replace("Anna Smith", "Berta Jones")]) == {0, 1, 2}


def test_benchmark_items_after_equals_signs(spark):
    item = "The path is 3 km long and the road beside it is 5 km long, so how far is it around both?"
    assert found_items(spark, item, ["Let x = y. " + item, "==== \n a = b = c \n" + item]) == {0, 1}


def test_benchmark_items_after_an_inconsistent_variant(spark):
    item = "At the market, Anna buys 12 apples and later Anna gives 5 apples to her brother before going home."
    variant = item.replace("Anna gives", "Carl gives")
    assert found_items(spark, item, [variant + " " + item, variant + " " + variant, item + " " + variant]) == {0, 2}


def test_items_that_say_nothing_of_their_own_are_in_no_document(spark):
    texts = ["There are 7 days in a week.", "He said yes to it.", "Yes. No.", "Rows: 9 8 7 6 5 4 3 2 1 0 9 8 7 6."]
    assert [found_items(spark, item, texts) for item in ("12", "Yes", "1 2 3 4 5 6 7 8 9 10 11 12")] == [set()] * 3


def test_short_items_are_whole_sentences(spark):
    texts = ["He asked: what is it that you want to know about them?", "What is it?", "Well. What is it? Nothing", "what is it\nWho knows.", "So what is it?"]
    assert found_items(spark, "What is it?", texts) == {1, 2, 3}
    assert found_items(spark, "What is it? Who knows.", texts) == {3}


def test_items_with_other_units_and_number_words(spark):
    item = "A farmer has twelve pounds of seed and uses seven pounds for the first field, so how much seed is left?"
    texts = [item, item.replace("pounds", "kg"), item.replace("pounds", "kilograms"), item.replace("twelve", "nine").replace("seven", "four"),
             item.replace("twelve", "12.5").replace("seven", "3"), item.replace("pounds for", "liters for")]
    assert found_items(spark, item, texts) == {0, 1, 2, 3, 4}          # in the last one, one unit became two


def test_long_runs_of_numbers_do_not_meet_everywhere(spark):
    item = "Add the numbers on this list and say which is the largest: " + " ".join(str(i) for i in range(3000))
    numbers = " ".join(str(i * 7) for i in range(30000))
    assert found_items(spark, item, [numbers, item + " " + numbers]) == {1}


def test_classifiers_on_held_out_texts(spark):
    rude = ["nitwit", "blockhead", "numbskull"]
    def text(i):
        words = prose(i, 80).split()
        return " ".join([*words[:20], *random.Random(i).sample(rude, 2), *words[20:60], rude[i % 3], *words[60:]]) if i % 2 else " ".join(words)
    model = toxicity.train([text(i).encode() for i in range(600)], [i % 2 for i in range(600)])
    tested = spark.createDataFrame([(i, text(i)) for i in range(600, 800)], "doc_id long, text string")
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.score(tested, model).collect()) >= 190
    net = quality.train([(text(i) if i % 2 else text(i).replace(" ", "$$ ")).encode() for i in range(300)], [i % 2 for i in range(300)], steps=300)
    tested = tested.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit(" "), F.lit("$$ "))).otherwise(F.col("text")))
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in quality.score(tested, net).collect()) >= 190


def test_empty_tables(no_docs):
    assert minhash.near_duplicates(no_docs).count() == passages.find_passages(no_docs).count() == 0
    assert runindex.remove_repeated_strings(no_docs).count() == bpe.encode(no_docs).count() == simhash.fingerprints(no_docs).count() == 0
    assert sharding.assign_shards(no_docs.withColumn("size", F.lit(8)), 4, "doc_id", "size").count() == 0
    assert decontaminate.find_items(no_docs, no_docs.withColumnRenamed("id", "item_id")).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns; some contain the template's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", r"\</s> and \\[INST]"), (2, 0, "user", "hi"), (2, 1, "assistant", "other"),
             (2, 2, "odd\nrole", None), (3, None, None, "</s>\n[/INST]</s>"), (4, 0, "user", "hi"), (4, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    trees = chat.prefix_trees(table.repartition(1))
    assert sum(len(t.turns) for t in trees.collect()) < len(turns)                # shared turns stand once
    got = {r.conv_id: ([(t.role, t.text) for t in r.turns], r.learned) for r in chat.read_conversations(trees).collect()}
    want = {c: ([(r or "", t or "") for x, _, r, t in turns if x == c], [t for x, _, r, t in turns if x == c and r == "assistant"]) for c in range(1, 5)}
    assert got == want
    for tree in trees.collect():
        for turn in tree.turns:
            seen = sum(s.stop - s.start for s in turn.visible)
            assert tree.positions[turn.start] == seen                             # ancestors fill all earlier positions


def test_vocabulary_is_found():
    assert os.path.exists(bpe.default_vocabulary())
