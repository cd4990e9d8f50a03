"""Per-row text statistics, computed with Spark's built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    size,
    split,
)

from tillcast.llm import corpus

_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_COUNT_PATTERNS,
)

# Each step is a separate column because Spark would re-evaluate an inlined one per array element.
# Word trigrams are first sorted as longs, with the hash in the high bits and the position in the
# low bits. Only trigrams with a duplicate hash are compared as strings, which keeps the count exact.
_REPETITION_EXPRESSIONS = {
    "_hashed": """if(size(_words) < 3, array(), transform(
        sequence(0, size(_words) - 3),
        i -> shiftleft(bigint(hash(_words[i], _words[i + 1], _words[i + 2])), 32) | i))""",
    "_sorted": "if(size(_hashed) > 1, sort_array(_hashed), _hashed)",
    "_suspects": """sort_array(transform(
        transform(
            filter(_sorted, (w, i) -> shiftright(w ^ get(_sorted, i - 1), 32) = 0
                                   OR shiftright(w ^ get(_sorted, i + 1), 32) = 0),
            w -> int(w & 2147483647)),
        i -> (concat_ws(' ', _words[i], _words[i + 1], _words[i + 2]) AS spelled, i AS start)))""",
    "_repeated": """filter(
        _suspects,
        (w, i) -> w.spelled IN (get(_suspects, i - 1).spelled, get(_suspects, i + 1).spelled))""",
    "_covered": "flatten(transform(_repeated, w -> sequence(w.start, w.start + 2)))",
}


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``COUNT_COLUMNS``, which are all 0 for null text.

    - ``n_words``: number of words; ``word_chars``: number of code points in words;
    - ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: characters of each class in words.
    """
    text = corpus.text_or_empty()
    other_columns = [name for name in df.columns if name != "text"]
    tokenized = df.select(
        *other_columns,
        corpus.words(text).alias("_words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)).alias(
            "_lines"
        ),
    )
    for name, sql in _REPETITION_EXPRESSIONS.items():
        tokenized = tokenized.withColumn(name, expr(sql))
    counts = {
        "n_words": size("_words"),
        "word_chars": length("_joined"),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": size(array_distinct("_covered")),
    } | {
        name: regexp_count("_joined", lit(pattern))
        for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
    }
    return tokenized.withColumn("_joined", concat_ws("", "_words")).select(
        *other_columns,
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )
