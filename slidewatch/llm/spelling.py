"""Words of a corpus that differ by one letter, and the spelling that each is probably a variant of.

All words are spelled into two tries, one from the front and one from the back, whose nodes have
numbers. Cut anywhere, a word is a pair of integers: the node of what comes before the cut and that of
what comes after it. With a letter skipped at the cut it is another pair. Words that share a pair
differ by that letter and by nothing else, so an equal join on pairs finds all neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewatch.llm.blocks import mixed
from slidewatch.session import materialize

#: Letters and occurrences that a word has at least.
LETTERS, OCCURRENCES = 5, 3
#: How many times as frequent as its variant a form is at least.
RATIO = 2
#: Characters looked at together, words counted before they are passed on, and letters cut together.
SLICE, COUNTED, SPELLED = 1 << 18, 1 << 16, 1 << 16

_RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text: str) -> Iterator[list[str]]:
    """The words of ``LETTERS`` letters or more, for a slice of the text at a time."""
    long = re.compile(_RUN.pattern[:-1] + f"{{{LETTERS},}}")
    at = 0
    while at < len(text):
        end = min(at + SLICE, len(text))
        if cut := _RUN.match(text, end):  # a slice ends where a run of letters does
            end = cut.end()
        yield long.findall(text[at:end].translate(_LOWER))
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, how often it comes in all texts of ``docs``, in lower case (A-Z only)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for some in words(text.as_py() or ""):
                    seen.update(some)
                    if len(seen) >= COUNTED:
                        yield counted()
                        seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, salt: int) -> np.ndarray:
    """The numbers of the trie nodes on each word's way: one for no letters, then one for each letter.

    A child's number follows from its parent's and the letter between them, so all tasks number the
    tries alike without sharing a table. Numbers have 64 bits, and pairs 128.
    """
    nodes = np.empty(len(letters) + len(starts), np.uint64)
    firsts = starts + np.arange(len(starts))
    nodes[firsts] = salt
    going = np.argsort(-lengths, kind="stable")
    for depth in range(int(lengths.max(initial=0))):
        going = going[:np.searchsorted(-lengths[going], -depth, "left")]
        at = firsts[going] + depth
        nodes[at + 1] = mixed(nodes[at] + (letters[starts[going] + depth].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return nodes


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word cut at each place, once whole and once with the next letter skipped.

    Of a run of equal letters, skipping any gives the same word; ``first`` marks the one to use then.
    """
    for batch in batches:
        texts = batch.column("word").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        for some in np.split(np.arange(len(texts)), np.searchsorted(ends, np.arange(SPELLED, ends[-1], SPELLED)) if len(texts) else []):
            if not len(some):
                continue
            letters = np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), np.uint32)
            lengths = np.array([len(texts[i]) for i in some])
            starts = np.cumsum(lengths) - lengths
            before = _nodes(letters, starts, lengths, 1)
            # the same from the back, then turned so that a node stands for the letters from its place on
            after = _nodes(letters[::-1], (len(letters) - starts - lengths)[::-1], lengths[::-1], 2)[::-1]
            owner = np.repeat(np.arange(len(some)), lengths + 1)
            last = np.cumsum(lengths + 1) - 1
            skips = np.setdiff1d(np.arange(len(before)), last, assume_unique=True)
            changed = np.append(True, letters[1:] != letters[:-1])
            changed[starts] = True
            rows = np.concatenate([owner, owner[skips]])
            ids, n = (batch.column(c).to_numpy()[some][rows] for c in ("word_id", "n"))
            yield pa.record_batch([
                np.concatenate([before, before[skips]]).view(np.int64), np.concatenate([after, after[skips + 1]]).view(np.int64), ids, n,
                np.arange(len(rows)) >= len(owner), np.concatenate([np.ones(len(owner), bool), changed])], ["prefix", "suffix", "word_id", "n", "skips", "first"])


def nearest_forms(vocabulary: DataFrame) -> DataFrame:
    """n_near and best (n and -word_id of the most frequent near word) for each word of ``vocabulary``
    (word_id, word, n) that has near words. ids ascend with the words.

    Words that share a pair of nodes differ in one letter, so no more meet than there are letters.
    """
    cuts = vocabulary.mapInArrow(_cuts, "prefix long, suffix long, word_id long, n long, skips boolean, first boolean")
    met = cuts.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("n", (-F.col("word_id")).alias("rank"), "skips", "first")).alias("all")).where(F.size("all") > 1)

    def near(x, y):
        replaced = x["skips"] & y["skips"] & (x["rank"] != y["rank"])
        return replaced | ((x["skips"] != y["skips"]) & x["first"] & y["first"])

    found = met.select("all", F.explode("all").alias("own")).select(
        (-F.col("own.rank")).alias("word_id"), F.filter("all", lambda y: near(F.col("own"), y)).alias("others")).where(F.size("others") > 0)
    best = F.array_max(F.transform("others", lambda y: F.struct(y["n"].alias("n"), y["rank"].alias("rank"))))
    return found.groupBy("word_id").agg(F.sum(F.size("others")).alias("n_near"), F.max(best).alias("best"))


def variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (text) with their probable spelling.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) in lower case, ``LETTERS`` long or longer,
    that come ``OCCURRENCES`` times or more. Returns word, n (occurrences), n_near (other words that one letter
    more, less or different makes), form (the most frequent of these, the first in code-point order
    among equals, if ``RATIO`` times as frequent as the word; else null), form_n, and root (where forms of forms
    lead to; the word itself if it has none). Null and empty texts have no words; repeated
    documents count as often as they come.
    """
    counted = word_counts(docs).where(F.col("n") >= OCCURRENCES)
    vocabulary = materialize(counted.orderBy("word").withColumn("word_id", F.monotonically_increasing_id()), "vocabulary")
    near = vocabulary.join(nearest_forms(vocabulary), "word_id", "left")
    form = F.when(F.col("best.n") >= RATIO * F.col("n"), -F.col("best.rank"))
    words = materialize(near.select("word_id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form_id"),
                                    F.when(form.isNotNull(), F.col("best.n")).alias("form_n")), "near-words")
    # each round looks twice as far; forms grow more frequent by RATIO, so there are few rounds
    roots = words.where("form_id is not null").select("word_id", F.col("form_id").alias("root_id"))
    going = True
    while going:
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next"))
        roots = materialize(roots.join(further, "root_id", "left").select("word_id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), "word-roots")
        going = bool(roots.where("moved").limit(1).count())
        roots = roots.drop("moved")
    names = vocabulary.select("word_id", "word")
    return (words.join(roots, "word_id", "left")
            .join(names.select(F.col("word_id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
            .join(names.select(F.col("word_id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
