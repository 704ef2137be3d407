"""License notices in a corpus, by an exact set-similarity join of text blocks and templates.

A block matches a template if it holds at least a given share of the template's distinct words.
Words are ordered from rare to frequent over the whole corpus. A matching pair must then share one
of the first few words of both sides (prefix filter), the block must have enough words (length
filter), and enough must remain after the first shared one (positional filter; Xiao et al., 2008).
The filters lose no match, and survivors are verified exactly. Only built-in functions are used.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.columns import sanitized_text
from replenish.llm.license_notices import NOTICES, LICENSE_PHRASES, NoticeTemplate
from replenish.sources.folders import materialize

# In lower-cased text, all of ASCII but small letters and digits separates words.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The only sign outside ASCII that lower-casing would turn into a plain ASCII letter.
_KELVIN, _NO_LETTER = "\u212a", "\ufffd"
_MIN_STRIDE = 32


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, where license names stand, and which licenses apply.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    ``phrases``. ``labels`` adds those of the matching ``notices``, and ``score`` is the highest
    containment of one, or 0. Blocks overlap by half, and half a block holds the longest template,
    so a notice is found wherever it stands and however its lines wrap.

    Texts are read once, whole, and never shuffled. A null or empty text has no words, no labels
    and null positions. Repeated rows and null ids each get their row, and tied templates all give
    their label. Other columns are ignored, and an empty table gives no rows.
    """
    stride = max(
        [_MIN_STRIDE, *(len(tokenize_template(notice.text)) for notice in notices)]
    )
    templates = [frozenset(tokenize_template(notice.text)) for notice in notices]
    vocabulary = {
        word for notice in notices for word in tokenize_template(" ".join(notice[1:]))
    }
    least = min(
        (_min_overlap(len(words), min_containment) for words in templates), default=1
    )

    lowered = F.lower(F.replace(sanitized_text(), F.lit(_KELVIN), F.lit(_NO_LETTER)))
    split = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    digested = split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_matches(F.col("words"), phrases).alias("places"),
        _blocks(F.col("words"), vocabulary, stride, least).alias("blocks"),
    )
    digested = materialize(digested, "license-blocks")

    blocks = digested.select(
        "row", F.inline(F.transform("blocks", _with_adjacent_block_words))
    )
    found = _resolve_labels(
        containment_join(blocks, templates, min_containment), notices
    )
    labels = F.array_union("places.label", F.coalesce("found", F.array()))
    return digested.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("places.label")).alias("base_labels"),
        F.array_sort(labels).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[frozenset[str]], min_containment: float
) -> DataFrame:
    """Each block with the number of each ``template`` it contains, and the ``containment``.

    ``blocks`` has distinct ``words``. Only the templates' own words are counted and ranked, since
    no other can add to an overlap; so the templates bound all that is collected or broadcast.
    """
    needed = [_min_overlap(len(words), min_containment) for words in templates]
    vocabulary = sorted(frozenset().union(*templates))
    occurrences = blocks.select(F.explode("words").alias("word"))
    counted = occurrences.filter(F.col("word").isin(vocabulary)).groupBy("word").count()
    frequency = dict(counted.collect())
    by_rarity = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    rank = {word: number for number, word in enumerate(by_rarity, 1)}

    ordered = [sorted(words, key=rank.get) for words in templates]
    ranked = F.lit([[rank[word] for word in own] for own in ordered]).cast(
        "array<array<int>>"
    )
    index = blocks.sparkSession.range(1, numPartitions=1)
    index = index.select(F.posexplode(ranked).alias("template", "_own"))
    index = index.withColumn(
        "_needed", F.lit(needed).cast("array<int>")[F.col("template")]
    )
    index = index.withColumn("_rank", F.explode(_rank_prefix("_own", F.col("_needed"))))

    order = F.lit(by_rarity).cast("array<string>")
    ranks = F.transform("words", lambda word: F.array_position(order, word).cast("int"))
    # Most blocks hold no word of any template's prefix, and need not be put in order at all.
    leading = sorted(
        {word for own, n in zip(ordered, needed) for word in own[: len(own) - n + 1]}
    )
    probes = blocks.filter(F.exists("words", lambda word: word.isin(leading)))
    probes = probes.withColumn("_ranks", F.sort_array(F.array_remove(ranks, 0)))
    prefix = _rank_prefix("_ranks", F.lit(min(needed, default=1)))
    probes = probes.select("*", F.posexplode_outer(prefix).alias("_at", "_rank"))

    long_enough = F.size("_ranks") >= F.col("_needed")
    enough_left = F.size("_ranks") - F.col("_at") >= F.col("_needed")
    candidates = probes.join(F.broadcast(index), "_rank").filter(
        long_enough & enough_left
    )
    # A pair meets once per shared prefix word; only the meeting at the rarest one reports it.
    shared = F.array_intersect("_ranks", "_own")
    verified = (F.size(shared) >= F.col("_needed")) & (
        F.array_min(shared) == F.col("_rank")
    )
    containment = (F.size(shared) / F.size("_own")).alias("containment")
    return candidates.filter(verified).select(*blocks.columns, "template", containment)


def tokenize_template(text: str) -> list[str]:
    """The words of a template, split like those of a document."""
    return re.findall(_WORD_PATTERN, text.replace(_KELVIN, _NO_LETTER).lower())


def _with_adjacent_block_words(words: Column, number: Column) -> Column:
    """A block's edge may cut off the very word that rules a template out, so look next door too."""
    nearby = F.flatten(F.slice("blocks", F.greatest(number, F.lit(1)), 3))
    return F.struct(words.alias("words"), nearby.alias("nearby"))


def _resolve_labels(matches: DataFrame, notices: Sequence[NoticeTemplate]) -> DataFrame:
    """Per ``row``, the labels ``found`` and the best ``score``, with close relatives told apart."""

    def of_notice(values: list, kind: str) -> Column:
        return F.lit(values).cast(f"array<{kind}>")[F.col("template")]

    needs = of_notice(
        [tokenize_template(notice.needs) for notice in notices], "array<string>"
    )
    unless = of_notice(
        [tokenize_template(notice.unless) for notice in notices], "array<string>"
    )
    confirmed = (F.size(F.array_except(needs, "words")) == 0) & ~F.arrays_overlap(
        unless, "nearby"
    )
    labels = F.collect_set(of_notice([notice.label for notice in notices], "string"))
    per_row = matches.filter(confirmed).groupBy("row")
    return per_row.agg(labels.alias("found"), F.max("containment").alias("score"))


def _min_overlap(n_words: int, min_containment: float) -> int:
    if not n_words or not 0 < min_containment <= 1:
        raise ValueError("a template needs a word, and min_containment lies in (0, 1]")
    return math.ceil(Fraction(str(min_containment)) * n_words)


def _rank_prefix(ranks: str, needed: Column) -> Column:
    return F.slice(ranks, 1, F.greatest(F.size(ranks) - needed + 1, F.lit(0)))


def _blocks(words: Column, vocabulary: set[str], stride: int, least: int) -> Column:
    """The distinct template words of each block that has at least ``least`` of them."""

    def block(start: Column) -> Column:
        inside = F.slice(words, start, 2 * stride)
        return F.array_distinct(
            F.filter(inside, lambda word: word.isin(sorted(vocabulary)))
        )

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - stride, F.lit(1)), F.lit(stride)
    )
    return F.filter(F.transform(starts, block), lambda own: F.size(own) >= least)


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """The ``start`` and ``label`` of every place where a phrase's words stand side by side."""

    def places(phrase: list[str], label: str) -> Column:
        def stands_at(start: Column) -> Column:
            same = (F.get(words, start + i) == word for i, word in enumerate(phrase))
            return reduce(lambda a, b: a & b, same)

        starts = F.filter(F.sequence(F.lit(0), F.size(words)), stands_at)
        starts = F.when(F.array_contains(words, phrase[-1]), starts).otherwise(
            F.array()
        )
        named = F.lit(label).alias("label")
        return F.transform(starts, lambda start: F.struct(start.alias("start"), named))

    none = F.array().cast("array<struct<start: int, label: string>>")
    return F.concat(
        none,
        *(places(tokenize_template(text), label) for text, label in phrases.items()),
    )
