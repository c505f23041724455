"""Line normalisation, SimHash and edit similarity using Spark built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    sqrt,
    struct,
    when,
    zip_with,
)

from tablecraft.llm.corpus import bind

SIMHASH_BITS = 64

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_LATIN1_ALPHANUMERICS = "".join(char for char in map(chr, range(256)) if char.isalnum())
# Matches space-separated words. Explicit character lists match much faster than Unicode classes.
_PHRASE_PATTERN = (
    f"{_WORD_CHAR_PATTERN}(?:[{_LATIN1_ALPHANUMERICS} ]*{_WORD_CHAR_PATTERN})*+"
)
# A count of up to seven fits in a four-bit lane without overflowing into the sign bit.
_WORDS_PER_ROW, _LANE_BITS = 7, 4
_LOOKAHEAD = 4
# Unrelated texts typically exhaust an edit budget within this many characters per edit, plus a margin.
_CHARACTERS_PER_EDIT, _SPARE_CHARACTERS = 1.5, 3
_SIGN_BIT = 1 << (SIMHASH_BITS - 1)


def bit_pattern(bits: int) -> Column:
    """Return a signed ``bigint`` literal with the given 64-bit pattern."""
    return lit((bits ^ _SIGN_BIT) - _SIGN_BIT).cast("bigint")


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its sequences of letters, marks and digits with single spaces."""
    delimited = replace(lower(line), lit("  "), lit("."))
    return concat_ws(" ", regexp_extract_all(delimited, lit(_PHRASE_PATTERN), lit(0)))


def tokenize_line(line: Column) -> Column:
    """Split a line into words after applying :func:`normalise_line`."""
    return array_remove(split(normalise_line(line), " "), "")


def with_simhash(df: DataFrame) -> DataFrame:
    """Replace the ``words`` column with a ``simhash`` that weights each distinct word equally.

    The other columns form the row key. Duplicate rows are merged and rows without words are
    dropped. Words are never shuffled: each task counts their hash bits in generated code, first in
    narrow lanes for a few words at a time, then with two counters packed into each sum.
    """
    key_cols = [name for name in df.columns if name != "words"]
    starts_sql = f"sequence(0, size(words) - 1, {_WORDS_PER_ROW})"
    word_hashes = {
        f"bits_{n}": expr(
            f"if(start + {n} < size(words), xxhash64(words[start + {n}]), 0)"
        )
        for n in range(_WORDS_PER_ROW)
    }
    lane_lsb_mask = sum(1 << bit for bit in range(0, SIMHASH_BITS, _LANE_BITS))
    lanes = {
        f"lanes_{n}": expr(
            " + ".join(
                f"(shiftright({hash_col}, {n}) & {lane_lsb_mask}L)"
                for hash_col in word_hashes
            )
        )
        for n in range(_LANE_BITS)
    }
    half_bits = SIMHASH_BITS // 2
    lane_pair_mask = (2**_LANE_BITS - 1) * (1 | 1 << half_bits)
    shift_args = (
        f"lanes_{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}"
        for bit in range(half_bits)
    )
    bit_counts = (
        expr(f"sum(shiftright({args}) & {lane_pair_mask}L) AS tally_{bit}")
        for bit, args in enumerate(shift_args)
    )
    # Adding this bias sets bit 30 of a packed counter only when it exceeds half the word count.
    bias_sql = f"({2**30 - 1}L - voters DIV 2) * {1 | 1 << half_bits}L"
    majority_bits = (
        f"shiftleft(shiftright(tally_{bit} + bias, 30) & {1 | 1 << half_bits}L, {bit})"
        for bit in range(half_bits)
    )
    return (
        # Wrap in explode, or Spark would evaluate array_distinct again for the non-empty filter.
        df.withColumn("words", explode(array(array_distinct("words"))))
        .filter("size(words) > 0")
        .withColumn("start", expr(f"explode({starts_sql})"))
        .withColumns(word_hashes)
        .withColumns(lanes)
        .groupBy(*key_cols)
        .agg(
            expr(f"sum(least(size(words) - start, {_WORDS_PER_ROW})) AS voters"),
            *bit_counts,
        )
        .withColumn("bias", expr(bias_sql))
        .select(*key_cols, expr(" | ".join(majority_bits)).alias("simhash"))
    )


def is_edit_similar(left: Column, right: Column, similarity: float) -> Column:
    """Check whether two normalised lines have ``1 - edit_distance / max_length >= similarity``.

    Common leading and trailing words are stripped first. The full Levenshtein comparison runs only
    if neither a greedy alignment nor a narrow-band comparison confirms a match, and the suffixes
    alone do not rule one out. None of these shortcuts changes the result.
    """

    def compare(pair: Column) -> Column:
        stripped = _strip_common_affixes(pair["a"], pair["b"])
        return bind(
            stripped,
            lambda words: _is_within_edit_budget(
                words["a"], words["b"], pair["budget"]
            ),
        )

    budget = edit_budget(F.length(left), F.length(right), similarity).alias("budget")
    pair = struct(split(left, " ").alias("a"), split(right, " ").alias("b"), budget)
    return when(left == right, True).otherwise(bind(pair, compare))


def edit_budget(left_length: Column, right_length: Column, similarity: float) -> Column:
    """Return the maximum edit distance allowed between two texts of the given lengths."""
    return floor(greatest(left_length, right_length) * (1 - similarity) + 1e-9).cast(
        "int"
    )


def comparison_prefix(normalised_line: Column, similarity: float) -> Column:
    """Return the prefix of a normalised line that :func:`heads_allow_link` needs."""
    budget = edit_budget(F.length(normalised_line), lit(0), similarity)
    return F.left(
        normalised_line,
        ((_CHARACTERS_PER_EDIT + 0.1) * budget + _SPARE_CHARACTERS).cast("int"),
    )


def heads_allow_link(a: Column, b: Column, similarity: float) -> Column:
    """Check whether two lines could be similar, given each one's ``length`` and ``head`` prefix.

    There are no false negatives, because trimming the same number of characters from the same end
    of two texts never increases their edit distance.
    """
    budget = edit_budget(a["length"], b["length"], similarity)
    suffix_lengths = (line["length"] - F.length(line["head"]) for line in (a, b))
    trim_length = greatest(
        _trimmable_length(a["length"], b["length"], budget), *suffix_lengths
    )
    prefixes = (F.left(line["head"], line["length"] - trim_length) for line in (a, b))
    # If this many leading characters match, the budget covers the rest of the prefixes.
    sufficient_length = greatest(a["length"], b["length"]) - trim_length - budget
    has_common_prefix = F.left(a["head"], sufficient_length) == F.left(
        b["head"], sufficient_length
    )
    return when(has_common_prefix, True).otherwise(levenshtein(*prefixes) <= budget)


def _trimmable_length(
    left_length: Column, right_length: Column, budget: Column
) -> Column:
    """Estimate how many characters two unrelated texts can each drop and still exceed a budget."""
    remaining_budget = greatest(budget - F.abs(left_length - right_length) + 1, lit(0))
    required_length = (
        _CHARACTERS_PER_EDIT * sqrt(budget.cast("double") * remaining_budget)
        + _SPARE_CHARACTERS
    )
    return least(left_length, right_length) - required_length.cast("int")


def _estimate_alignment_savings(a: Column, b: Column) -> Column:
    """Return the edits a greedy word alignment saves over deleting ``a`` and inserting ``b``.

    Each word includes a trailing space. A matched word saves two edits per character. A ``gap``
    between matches saves one for each character that can be substituted with one in the other gap.
    """

    def align_word(acc: Column, word: Column) -> Column:
        position = acc["place"]
        gap = acc["gap"]
        savings = acc["saved"]
        length = F.length(word) + 1
        skipped_length, matches = lit(0), []
        for offset in range(_LOOKAHEAD):
            candidate = get(b, position + offset)
            gain = 2 * length + least(gap, skipped_length)
            matches.append(
                when(
                    candidate == word,
                    make_state(position + offset + 1, lit(0), savings + gain),
                )
            )
            skipped_length += F.length(candidate) + 1
        return coalesce(*matches, make_state(position, gap + length, savings))

    def make_state(position: Column, gap: Column, savings: Column) -> Column:
        return struct(position.alias("place"), gap.alias("gap"), savings.alias("saved"))

    return aggregate(a, make_state(lit(0), lit(0), lit(0)), align_word)["saved"]


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Strip the common prefix and suffix from word arrays ``a`` and ``b``, which must differ."""

    def common_prefix_length(left: Column, right: Column) -> Column:
        matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return array_position(matches, False).cast("int") - 1

    def slice_middles(prefix_length: Column, suffix_length: Column) -> Column:
        middles = (
            F.slice(
                words, prefix_length + 1, size(words) - prefix_length - suffix_length
            )
            for words in (a, b)
        )
        return struct(*(middle.alias(name) for middle, name in zip(middles, "ab")))

    def strip_affixes(prefix_length: Column) -> Column:
        suffix_length = least(
            common_prefix_length(reverse(a), reverse(b)),
            size(a) - prefix_length,
            size(b) - prefix_length,
        )
        return bind(suffix_length, lambda length: slice_middles(prefix_length, length))

    return bind(common_prefix_length(a, b), strip_affixes)


def _is_within_edit_budget(a: Column, b: Column, budget: Column) -> Column:
    """Check whether two word arrays, joined with a space after each word, are within ``budget``."""

    def join_words(words: Column) -> Column:
        text = array_join(array_append(words, ""), " ")
        return bind(
            text,
            lambda value: struct(value.alias("text"), F.length(value).alias("length")),
        )

    def compare(pair: Column) -> Column:
        texts, lengths = (
            [pair[n][name] for n in range(2)] for name in ("text", "length")
        )
        trim_length = _trimmable_length(*lengths, budget)
        suffixes = (
            F.right(text, length - trim_length) for text, length in zip(texts, lengths)
        )
        should_align = 2 * size(array_except(a, b)) <= size(a)
        # Levenshtein runtime grows with its threshold, so try the smaller thresholds first.
        within_narrow, within_medium, within_full = (
            call_function("levenshtein", *texts, (budget / divisor).cast("int")) >= 0
            for divisor in (16, 4, 1)
        )
        return (
            when(greatest(*lengths) <= budget, True)
            .when(
                should_align
                & (sum(lengths) - _estimate_alignment_savings(a, b) <= budget),
                True,
            )
            .when(within_narrow, True)
            .when(levenshtein(*suffixes) > budget, False)
            .otherwise((trim_length <= 0) | within_medium | within_full)
        )

    return bind(array(join_words(a), join_words(b)), compare)
