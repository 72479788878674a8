"""Benchmark items that reappear in documents, also with other names and numbers.

Texts are turned into templates: numbers, also written as words, the word after a number
(its unit, or what is counted), and names (runs of capitalised words) become typed placeholders.
So does the word that begins a sentence, since it may be a name or not.  Every window of template words is hashed and joined with those windows of
the benchmark items that hold some words of their own.  An item
counts as found in a document when most of its windows are there and, at one of the places
where it stands, its slots are filled consistently: where the item repeats a name or
number, the document repeats the one that stands in for it.  An item shorter than a window has to be
a whole sentence of the document, or several, since its few words may well stand inside others.
Everything runs as DataFrame expressions.

Defined results: null and empty texts match nothing; nor do items that say nothing of their own,
such as a number, one word, or a row of numbers; equal items are
reported under their smallest id; an item that stands in a document several times is
reported once; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sizes import measured
from quarry.tables import load

WINDOW = 8                   # words compared at once
LEAST_SHARE = 0.6            # of an item's windows that a document must hold
LEAST_CONSISTENT = 0.8       # of the repetitions in an item's slots that the document has as well
LEAST_WORDS = 2              # that are no placeholders, in a window or a short item that counts
NUMBERS = ("one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
           "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million").split()
NUMBER = "|".join(f"{first}(?:{'|'.join(n[1:] for n in NUMBERS if n[0] == first)})" for first in sorted({n[0] for n in NUMBERS}))
SENTENCE_END = r"[.!?]+(?=\s)|\n+"
SIGNS = ".,;:!?\"'()[]{}|#$%&*<>=_“”„«»…"
NAME = r"\p{Lu}\p{Ll}\p{L}*"
VALUE, TIE = "\x01", "\x02"  # before what a placeholder replaces; between the words of one name


def _valued(text: Column) -> Column:
    """A text's words with blanks between them, and with placeholders that carry what they replace after VALUE.

    ``§n`` is a name, ``§i`` what begins a sentence, ``§d`` a number and ``§u`` the word after it.
    """
    # What a match starts with is rare, and looking behind comes after it: that saves most of the time.
    free = F.concat(F.lit(". "), F.regexp_replace(text, f"[§{VALUE}{TIE}]", " "))
    whole = F.regexp_replace(free, r"[.,](?=\d)(?<=\d.)", "")
    tied = F.regexp_replace(whole, rf"(\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}\p{{L}}*)\s(?=\p{{Lu}}\p{{Ll}})", f"$1{TIE}")
    begun = F.regexp_replace(tied, r"([.!?]\s+)(?=\p{L})", f"$1§i{VALUE}")
    named = F.regexp_replace(begun, rf"(\p{{Lu}}(?<![\p{{L}}{VALUE}{TIE}].)\p{{Ll}}\p{{L}}*)", f"§n{VALUE}$1")
    blanks = "\n\t\r "
    plain = F.translate(F.lower(named), blanks + SIGNS, " " * len(blanks + SIGNS))
    counted = F.regexp_replace(plain, rf" ((?:{NUMBER})(?= ))", f" §d{VALUE}$1")
    numbered = F.regexp_replace(counted, r"(\d(?<![\p{L}\d].)\d*)", f"§d{VALUE}$1 ")
    return F.regexp_replace(numbered, "(§d[^ ]* +)([^ §]+)", f"$1§u{VALUE}$2")


def _split(words: Column) -> Column:
    return F.array_remove(F.split(words, " "), "")


def _template(text: Column) -> Column:
    """A text's template words."""
    return _split(F.regexp_replace(_valued(text), f"{VALUE}[^ ]*", ""))


def _own_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda word: ~word.startswith("§")))


def _placed(templates: DataFrame, key: str, place: str, least: int = 0) -> DataFrame:
    """One row per run of WINDOW words: (key, place, its hash); only runs with ``least`` words that are no placeholders."""
    def window(at: Column) -> Column:
        run = F.slice("words", at, WINDOW)
        return F.when(_own_words(run) >= least, F.xxhash64(run)) if least else F.xxhash64(run)

    last = F.size("words") - WINDOW + 1
    hashes = F.when(last > 0, F.transform(F.sequence(F.lit(1), last), window))
    # Without "outer", Spark would work out every template twice, the first time to leave out short ones.
    return templates.select(key, F.posexplode_outer(hashes).alias(place, "window")).where(F.col("window").isNotNull())


def _sentences(text: Column) -> Column:
    """The template words of each sentence, joined by blanks; the word that begins it stays as it is."""
    kept = F.transform(F.split(text, SENTENCE_END), lambda sentence: F.array_join(_split(F.regexp_replace(
        F.regexp_replace(_valued(sentence), f"§i{VALUE}", ""), f"{VALUE}[^ ]*", "")), " "))
    return F.filter(kept, lambda sentence: sentence != "")


def _find_short(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items shorter than a window that are whole sentences of a document."""
    wanted = items.select("item_id", _sentences(F.col("text")).alias("sentences")).where(
        _own_words(F.split(F.array_join("sentences", " "), " ")) >= LEAST_WORDS)
    lengths = [row.n for row in wanted.select(F.size("sentences").alias("n")).distinct().collect()]      # fewer than WINDOW numbers
    if not lengths:
        return docs.select("doc_id").limit(0).join(items.select("item_id").limit(0), F.lit(True)).withColumn("share", F.lit(1.0))
    read = docs.select("doc_id", _sentences(F.col("text")).alias("sentences"))

    def runs(n: int) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size("sentences") - n + 1), lambda at: F.xxhash64(F.slice("sentences", at, n)))
        return F.when(F.size("sentences") >= n, hashes).otherwise(F.array().cast("array<bigint>"))

    known = measured(wanted.select("item_id", F.xxhash64("sentences").alias("run")))
    return (read.select("doc_id", F.explode(F.flatten(F.array(*map(runs, lengths)))).alias("run")).join(known, "run")
            .select("doc_id", "item_id", F.lit(1.0).alias("share")).distinct())


def _slots(texts: DataFrame, key: str, value: str, repeated: bool) -> DataFrame:
    """One row per filled slot: (key, place of the word, what fills it).

    With ``repeated`` a word that begins a sentence counts only if the text has it as a name elsewhere.
    """
    words = texts.select(key, _split(_valued(F.col("text"))).alias("all")).select(key, "all", F.posexplode("all").alias("place", value))
    name = F.regexp_replace(value, "^§i", "§n")
    wanted = F.col(value).startswith("§")
    if repeated:
        wanted &= F.array_contains("all", name)
    # Of a name the last word counts: the first may belong to the sentence, as in "So Anna Smith".
    return words.where(wanted).select(key, "place", F.regexp_replace(name, f"{VALUE}.*{TIE}", VALUE).alias(value))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): the benchmark items found in each document.

    ``docs`` has doc_id and text, ``items`` has item_id and text.
    """
    known = items.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    templates = known.select("item_id", _template(F.col("text")).alias("words"))
    short = known.join(templates.where(F.size("words") < WINDOW).select("item_id"), "item_id")
    # A window that an item repeats stands for all its places.
    item_windows = (_placed(templates, "item_id", "item_place", LEAST_WORDS)
                    .groupBy("item_id", "window").agg(F.min("item_place").alias("item_place")))
    sizes = item_windows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"))
    doc_windows = _placed(docs.select("doc_id", _template(F.col("text")).alias("words")), "doc_id", "doc_place")
    shared = (doc_windows.join(measured(item_windows), "window")
              .select("doc_id", "item_id", "item_place", (F.col("doc_place") - F.col("item_place")).alias("shift")).distinct().checkpoint())
    # How much of the item is in the document, and every place where enough of it stands.
    found = measured(shared.select("doc_id", "item_id", "item_place").distinct().groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
                     .join(sizes, "item_id").withColumn("share", F.col("n") / F.col("n_windows"))
                     .where(F.col("share") >= LEAST_SHARE).select("doc_id", "item_id", "share"))
    held = shared.join(found, ["doc_id", "item_id"]).groupBy("doc_id", "item_id", "share", "shift").agg(F.count(F.lit(1)).alias("n"))
    most = held.groupBy("doc_id", "item_id").agg(F.max("n").alias("most"))
    places = measured(held.join(most, ["doc_id", "item_id"]).where(F.col("n") >= LEAST_SHARE * F.col("most"))
                      .select("doc_id", "item_id", "shift", "share"))
    # Only documents with a hit are read again, for what fills their slots.  The checkpoint keeps
    # Spark from splitting the others' texts as well, to leave out those without words.
    hit = docs.select("doc_id", "text").join(measured(found.select("doc_id").distinct()), "doc_id").checkpoint()
    at = ["doc_id", "item_id", "shift"]
    pairs = (places.join(_slots(known, "item_id", "item_value", True), "item_id")
             .withColumn("place", F.col("place") + F.col("shift"))
             .join(_slots(hit, "doc_id", "doc_value", False), ["doc_id", "place"])
             .groupBy(*at, "item_value", "doc_value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*at, "item_value").agg(F.max("n").alias("same"), F.sum("n").alias("n"))
             .where(F.col("n") > 1).groupBy(*at).agg((F.sum(F.col("same") - 1) / F.sum(F.col("n") - 1)).alias("consistent")))
    return (places.join(pairs, at, "left").where(F.coalesce("consistent", F.lit(1.0)) >= LEAST_CONSISTENT)
            .select("doc_id", "item_id", "share").distinct().unionByName(_find_short(docs, short)))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(measured(find_items(docs, items).select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item's id and the share of it that was found."""
    return find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
