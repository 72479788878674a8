"""Packing, fill-in-middle texts and the audit of filters, against plain versions of the same rules.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import filter_audit, infill, packing

SCHEMA = "doc_id long, text string, lang string, id long, name string, part string, n int, ids string"   # with names the operators use


def document(i, text, lang="en"):
    return i, text, lang, 7, "x", "y", 3, "z"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh,.XYZ") for _ in range(pick.randint(1, 9))) for _ in range(words))


TEXTS = [None, "", " ", "one", "Two words", "two words", "a<P>b", "half <M", "<<S", "é𝄞 ñ\n\tx" * 30, prose(1, 3000), prose(2, 40), prose(2, 40),
         "x" * 5000, "see <|endoftext|> here", *[prose(i, i * 7) for i in range(3, 60)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*(document(i, t) for i, t in enumerate(TEXTS)), document(5, "two words"), document(None, "no id")], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


# ---------------------------------------------------------------- fill-in-middle

def test_infill_equals_a_plain_version(docs):
    got = infill.rearrange(docs).withColumn("back", infill.restored(F.col("form"), F.col("output"))).collect()
    given = [*enumerate(TEXTS), (5, "two words"), (None, "no id")]
    assert len(got) == len(given) and {r.form for r in got} == {"plain", "psm", "spm"}
    by_id = {}
    for r in got:
        by_id.setdefault(r.doc_id, []).append(r)
    for i, text in given:
        text = text or ""
        for r in by_id[i]:
            units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
            digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
            h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
            low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
            prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
            plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
            form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
            output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
            sizes = (None, None) if plain else (len(prefix), len(middle))
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(units), form, *sizes, output, text)


# ---------------------------------------------------------------- packing

def test_packed_pieces_hold_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    exact = Tokenizer.from_file(path)
    for window in (64, 1024):
        rows = packing.pack(docs.where("doc_id is not null and (doc_id != 5 or text is null)"), path, window).collect()
        whole, sequences = {}, {}
        for r in rows:
            whole.setdefault(r.doc_id, []).append(r)
            sequences.setdefault(r.sequence_id, []).append(r)
            assert len(r.ids) == 4 * r.length > 0
        assert set(whole) == set(range(len(TEXTS))) - {5}
        for i, parts in whole.items():
            parts.sort(key=lambda r: r.start)
            ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
            assert ids == [*exact.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0]
            assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
            assert {r.doc_tokens for r in parts} == {len(ids)}
        odd = []
        for parts in sequences.values():
            parts.sort(key=lambda r: r.offset)
            assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
            size = sum(r.length for r in parts)
            odd += [size] if size != window else []
        assert all(size < window and size.bit_count() == 1 for size in odd) and len(odd) == len(set(odd))
        assert sorted(sequences) == list(range(len(sequences)))


def test_a_frequent_length_is_packed_without_gaps():
    histogram = np.zeros(1024, np.int64)
    histogram[[0, 10, 300, 424, 700, 1000]] = 3, 5, 100000, 20, 70, 1
    plan = packing.Plan(histogram)
    filled = {}
    for length in (10, 300, 424, 700, 1000):
        for number in range(histogram[length]):
            for size, sequence, offset in plan.places(length, number):
                filled.setdefault(sequence, []).append((offset, size))
    sizes = []
    for parts in filled.values():
        parts.sort()
        assert all(parts[i][0] + parts[i][1] == parts[i + 1][0] for i in range(len(parts) - 1)) and parts[0][0] == 0
        sizes.append(sum(size for _, size in parts))
    assert sum(size != 1024 for size in sizes) <= 10 and min(filled) == 3


def test_long_runs_of_blanks_are_tokenised_as_well():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    text = "a" + " " * 1_200_000 + "b"
    assert packing.encoder(path).ids(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


# ---------------------------------------------------------------- filter audit

@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_share_weights_give_shapley_values(n):
    weights = filter_audit.share_weights(n)
    pick = random.Random(n)
    value = [0, *[pick.randint(0, 99) for _ in range(2 ** n - 1)]]
    for i in range(n):
        plain = 0
        for order in permutations(range(n)):
            before = sum(1 << j for j in order[:order.index(i)])
            plain += value[before | 1 << i] - value[before]
        assert sum(Fraction(w) * v for w, v in zip(weights[i], value, strict=True)) == plain


def test_audit_equals_filtering_in_every_order(spark):
    pick = random.Random(8)
    texts = [None, "", "a b", "a b", "WHY NOT", "50% off", " ".join(f"w{i}" for i in range(100)), " ".join(f"w{i}" for i in range(99)),
             " ".join(f"w{i % 80}" for i in range(101)), "\x0bq\x1cr ", "ÀÉ Àé", *[prose(i, 130) for i in range(5)]]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", "", None])) for i in [*range(150), 3, 3, 4]]
    marks = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([document(*row) for row in rows], SCHEMA)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.document_failures(docs, labels), "ABCDE", losses=["good", "toxic"])

    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i > first[text]}
        parts.setdefault(lang or "", []).append(({k for k, v in fails.items() if v}, *marks.get(i, (0, 0))))
    want, removed_by = {}, {}
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in m[0] for m in members) - len(gone), sum(m[0] == {name} for m in members),
                    sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone))
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got.collect()} == want
    assert {(r.part, r.filter_order[r.step - 1], r.shapley) for r in got.collect()} == {(*k, v) for k, v in removed_by.items()}


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert infill.rearrange(no_docs).collect() == []
    assert packing.pack(no_docs).collect() == []
    assert filter_audit.audit(filter_audit.document_failures(no_docs, labels), "ABCDE", losses=["good", "toxic"]).collect() == []


def test_query_columns(spark, sf_dir):
    pieces = packing.packed_pieces(spark, sf_dir)
    ids = packing.pack(spark.read.parquet(f"{sf_dir}/documents.parquet").limit(3)).select("ids").first()[0]
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
    assert pieces.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert infill.infill_digests(spark, sf_dir).columns[:3] == ["doc_id", "n", "form"]
