"""Grouping of spelling variants: words one edit apart, found through rotations.

A word with an end mark, rotated so that any chosen letter comes last, begins
with everything else in it.  All rotations are filed twice: without their last
letter, and whole.  Words that differ in one replaced letter then share the
rotation without that letter, and a word that lacks one letter of another has that
same rotation whole.  So each group of equal rotations holds exactly the words
that one edit at one place turns into each other, and no pair of words is compared.

A group has at most one word per letter that can stand at a place, plus one, so it
is small however many words there are.  Each member only takes the group's size
and its best other member from it; pairs are never listed.

A letter of a run of equal letters is only left out at the run's first place, so
two words that differ in length meet in one group only, and counts are exact.

Defined cases: null words are left out, as are words below the least length.  An
empty table gives no words.  Letters are Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.exact import folded
from recordflow.llm.storage import saved

#: Letters of western European words.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"
_END = "\x00"  # sorts before every letter and stands in no word


def letter_words(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every unbroken run of at least ``least_length`` letters, with A-Z in lower case."""
    runs = F.regexp_extract_all(text_col, F.lit(f"({LETTERS}{{{int(least_length)},}})"))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select("id", folded(F.col("run")).alias("word"))


def frequent_words(words: DataFrame, least_length: int = 6, least_count: int = 5, word_col: str = "word") -> DataFrame:
    """(word, n) of every distinct word that is long and frequent enough."""
    return (
        words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )


def _filed(words: DataFrame) -> DataFrame:
    """(key, word, n, kind) for each rotation: kind 0 is filed whole, 1 and 2 lack one letter.

    Kind 2 lacks a letter that follows an equal one.
    """
    size = F.length("word")
    before = lambda i: F.substring("word", F.lit(1), i)
    after = lambda i: F.substring("word", i + 1, size)
    letter = lambda i: F.substring("word", i, F.lit(1))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(after(i), F.lit(_END), before(i)).alias("key"), F.lit(0).alias("kind")))
    edited = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(after(i), F.lit(_END), before(i - 1)).alias("key"),
        F.when((i > 1) & (letter(i) == letter(i - 1)), 2).otherwise(1).alias("kind")))
    return words.select("word", "n", F.inline(F.concat(whole, edited)))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many of the ``words`` (word, n) are one edit away, and the most frequent of them.

    ``best`` is a struct (minus_n, word); of equally frequent words the first in code-point order counts.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "kind")
    groups = _filed(words).groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("all")).where("size(all) > 1")
    # A replaced letter links all words that lack one here; a missing letter links them with the whole word.
    groups = groups.select("all", F.filter("all", lambda m: m["kind"] > 0).alias("edited"),
                           F.filter("all", lambda m: m["kind"] == 1).alias("first"),
                           F.filter("all", lambda m: m["kind"] == 0).alias("whole"))
    name = lambda m: F.when(m.isNotNull(), F.struct(m["minus_n"].alias("minus_n"), m["word"].alias("word")))
    best_other = lambda members, m: F.get(members, F.when(F.get(members, F.lit(0))["word"] == m["word"], 1).otherwise(0))

    def met(m):
        """The number of this member's neighbours in the group and the best of them."""
        others = F.when(m["kind"] == 0, F.size("first")).otherwise(
            F.size("edited") - 1 + F.when(m["kind"] == 1, F.size("whole")).otherwise(0))
        best = F.when(m["kind"] == 0, name(F.get("first", F.lit(0)))).otherwise(F.least(
            name(best_other(F.col("edited"), m)), F.when(m["kind"] == 1, name(F.get("whole", F.lit(0))))))
        return F.struct(m["word"].alias("word"), others.cast("bigint").alias("near"), best.alias("best"))

    found = groups.select(F.inline(F.transform("all", met))).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the ``words`` (word, n).

    ``form`` is the most frequent word one edit away, if it is at least
    ``ratio`` (2 or more) times as frequent; ``root`` is where the forms lead.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = saved(words, "spelling-words")
    near = neighbours(words).withColumnRenamed("word", "_word")
    form_n = -F.col("best.minus_n")
    is_form = F.coalesce(form_n >= ratio * F.col("n"), F.lit(False))
    named = saved(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, form_n).alias("form_n")), "spelling-forms")
    steps = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the length of chain that has been followed; counts rise along it, so it ends
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        met = saved(steps.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        steps = met.select("word", F.coalesce("next", "root").alias("root"))
        if met.where("next is not null").isEmpty():
            break
    return named.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
