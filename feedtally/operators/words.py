"""Token streams and token counts over free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.counting import row_count
from feedtally.functions.text import tokens

DEFAULT_TOP_K = 100
DEFAULT_PHRASES = ("of the", "the the", "the of the")
# Log2 of the number of HyperLogLog buckets for the distinct-token estimate: 2^16
# buckets give about 0.4% relative standard error, so a 3% error is over seven
# standard errors away, for a sketch of 32 KB per task.
DISTINCT_WORDS_LG_K = 16
# Sketches are merged in two steps; the last one merges at most this many.
SKETCH_GROUPS = 256
PROVENANCE = ["file_name", "arrived_at", "line_no"]
# Possible starts of phrases that one task of a search counts.
STARTS_PER_TASK = 500_000


def word_occurrences(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per token occurrence: the line's provenance, 1-based position and token."""
    exploded = lines.select(*PROVENANCE, F.posexplode(tokens(F.col(text_col))).alias("_pos", "word"))
    return exploded.select(
        *PROVENANCE, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence, with no other columns."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_index(lines: DataFrame) -> DataFrame:
    """For each token, the deliveries and lines that hold it.

    One row per token and delivery: ``lines``, the numbers of the lines it occurs on,
    each once and ascending, and ``count``, all its occurrences there. Occurrences are
    counted per line first, so a list never holds more than one delivery's lines.
    """
    per_line = word_occurrences(lines).groupBy("word", *PROVENANCE).agg(F.count(F.lit(1)).alias("count"))
    return per_line.groupBy("word", "file_name", "arrived_at").agg(
        F.sort_array(F.collect_list("line_no")).alias("lines"), F.sum("count").alias("count")
    )


def find_phrases(places: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Where the tokens of each phrase follow one another, from the places of single tokens.

    ``places`` are ``word_occurrences`` with ``line``, a number that also tells copies of a
    line apart. A token found at position ``p`` that is the phrase's ``i``-th says that the
    phrase may start at ``p - i``; it does where all its tokens say so. A phrase given twice
    counts once, and one without tokens occurs nowhere.
    """
    spark = places.sparkSession
    given = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase STRING")
    parts = given.withColumn("_tokens", tokens(F.col("phrase"))).select(
        "phrase", F.size("_tokens").alias("_size"), F.posexplode("_tokens").alias("_at", "word")
    )
    wanted = {row["word"] for row in parts.select("word").distinct().collect()}
    # The list reaches the scan of an index sorted by word; the join is with the caller's own few phrases.
    found = places.filter(F.col("word").isin(*wanted)).join(F.broadcast(parts), "word")
    starts = found.select("phrase", "_size", "line", *PROVENANCE, (F.col("position") - F.col("_at")).alias("position"))
    # Nearly every start is a group of its own, which summing up before the shuffle would only
    # gather in memory. The number of tasks follows the number of starts.
    dealt = starts.repartition(starts.count() // STARTS_PER_TASK + 1, "phrase", "line", "position")
    counted = dealt.groupBy(*dealt.columns).count()
    return counted.filter((F.col("count") == F.col("_size")) & (F.col("position") > 0)).select("phrase", *PROVENANCE, "position")


#: A token whose letters, of any script, stand together.
WORD_IN_TOKEN = r"\A\P{L}*+(\p{L}++)\P{L}*+\z"


def spelling_variants(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """All pairs of words that are one inserted, missing or different letter apart.

    Tokens count without what surrounds their letters, in lower case, and not at all if
    something else is left inside. Words are not compared pair by pair: two words of one
    length differ in one letter if they are equal without it, and a longer word equals a
    shorter one without one of its letters. Each word is therefore listed once for each of its letters, by
    a hash of the rest, and those that meet are compared.
    """
    word = F.regexp_extract("word", WORD_IN_TOKEN, 1)
    bare = words(lines, text_col).groupBy("word").count().select(word.alias("word"), "count").filter("word != ''")
    vocabulary = bare.groupBy(F.lower("word").alias("word")).agg(F.sum("count").alias("count"))
    places = F.sequence(F.lit(1), F.char_length("word"))
    cut = vocabulary.select(
        "word", "count", F.posexplode(F.transform(places, lambda at: F.xxhash64(_without_letter(F.col("word"), at)))).alias("_at", "_rest")
    )
    one, other = cut.alias("one"), cut.alias("other")
    whole = vocabulary.withColumn("_rest", F.xxhash64("word")).alias("other")
    rest = [_without_letter(F.col(f"{side}.word"), F.col("_at") + 1) for side in ("one", "other")]
    # Equal hashes are not taken for equal letters.
    same_length = one.join(other, ["_rest", "_at"]).filter("one.word < other.word").filter(rest[0] == rest[1])
    longer = one.join(whole, "_rest").filter(rest[0] == F.col("other.word"))
    pair = [F.struct(F.col(f"{side}.count"), F.col(f"{side}.word")) for side in ("one", "other")]
    # A doubled letter can be left out in two places.
    near = same_length.select(*pair).toDF("one", "other").union(longer.select(*pair).toDF("one", "other")).distinct()
    first = (F.col("one.count") > F.col("other.count")) | (
        (F.col("one.count") == F.col("other.count")) & (F.col("one.word") < F.col("other.word"))
    )
    word, variant = F.when(first, F.col("one")).otherwise(F.col("other")), F.when(first, F.col("other")).otherwise(F.col("one"))
    return near.select(word.alias("w"), variant.alias("v")).select(
        F.col("w.word").alias("word"),
        F.col("v.word").alias("variant"),
        F.col("w.count").alias("word_count"),
        F.col("v.count").alias("variant_count"),
    )


def _without_letter(word: Column, at: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.char_length(word)))


def word_counts(lines: DataFrame, text_col: str = "value", count_type: str = "int") -> DataFrame:
    """Occurrences per distinct token.

    The aggregate is partial before the shuffle, so the most frequent tokens are
    combined inside each task and move as one row per task. Counts are 64-bit
    inside and cast to ``count_type``; a 32-bit overflow fails instead of wrapping.
    """
    return words(lines, text_col).groupBy("word").agg(row_count(count_type))


def top_words(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens, ranked by count, ties by token byte order.

    ``orderBy().limit(k)`` keeps only ``k`` rows per task before the final merge,
    so ranking runs on at most ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ordering = [F.col("count").desc(), F.col("word").asc()]
    best = counts.orderBy(*ordering).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "word",
        "count",
    )


def approx_distinct_words(
    lines: DataFrame, text_col: str = "value", lg_k: int = DISTINCT_WORDS_LG_K
) -> DataFrame:
    """Estimated number of distinct tokens, from a mergeable HyperLogLog sketch.

    Each task folds its tokens into a fixed-size sketch; only the sketches are
    merged, so no token is shuffled and memory does not grow with the data. They
    are merged in ``SKETCH_GROUPS`` groups first, so that no task merges all of them.
    """
    grouped = words(lines, text_col).withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS)
    sketches = grouped.groupBy("_group").agg(F.hll_sketch_agg("word", lg_k).alias("sketch"))
    return sketches.agg(
        F.round(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))).cast("long").alias("distinct_words")
    )


_TOKENS_SQL = """
WITH toks AS (
  SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
"""

WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT word, CAST(count(*) AS INTEGER) AS count FROM toks GROUP BY word
"""

WORD_INDEX_SQL = """
SELECT word, file_name, arrived_at, list(DISTINCT line_no ORDER BY line_no) AS lines, count(*) AS count
FROM (SELECT *, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_name, arrived_at
"""

TOP_WORDS_SQL = _TOKENS_SQL + """
, counted AS (SELECT word, CAST(count(*) AS INTEGER) AS count FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word) ASC) AS INTEGER) AS rank, word, count
FROM counted ORDER BY count DESC, encode(word) ASC LIMIT 100
"""

WORD_TOKENS_SQL = """
SELECT file_name, arrived_at, line_no,
       CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS position,
       unnest(toks) AS word
FROM (SELECT *, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines)
"""

DOCUMENT_WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS INTEGER) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

# DEFAULT_PHRASES, looked up at every position of every line.
PHRASE_SEARCH_SQL = """
WITH toks AS (
  SELECT file_name, arrived_at, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM text_lines
), starts AS (SELECT *, unnest(generate_series(1, len(t))) AS position FROM toks),
phrases AS (
  SELECT phrase, string_split(phrase, ' ') AS p FROM (VALUES ('of the'), ('the the'), ('the of the')) v(phrase)
)
SELECT phrase, file_name, arrived_at, line_no, CAST(position AS INTEGER) AS position
FROM starts JOIN phrases ON t[position : position + len(p) - 1] = p
"""

SPELLING_VARIANTS_SQL = """
WITH toks AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS token FROM text_lines),
bare AS (SELECT regexp_replace(token, '^\\P{L}+|\\P{L}+$', '', 'g') AS word FROM toks),
vocabulary AS (
  SELECT lower(word) AS word, count(*) AS n FROM bare WHERE regexp_full_match(word, '\\p{L}+') GROUP BY lower(word)
)
SELECT a.word, b.word AS variant, a.n AS word_count, b.n AS variant_count
FROM vocabulary a JOIN vocabulary b ON (a.n > b.n OR (a.n = b.n AND encode(a.word) < encode(b.word)))
 AND abs(length(a.word) - length(b.word)) <= 1
WHERE len(list_filter(generate_series(1, greatest(length(a.word), length(b.word))), lambda i:
  CASE WHEN length(a.word) = length(b.word) THEN a.word[:i-1] || a.word[i+1:] = b.word[:i-1] || b.word[i+1:]
       WHEN length(a.word) > length(b.word) THEN a.word[:i-1] || a.word[i+1:] = b.word
       ELSE b.word[:i-1] || b.word[i+1:] = a.word END)) > 0
"""
