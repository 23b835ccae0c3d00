"""Finding personal data in texts: by its form, and by the words that stand before it.

Addresses, numbers and the like that follow a strict form are found by patterns alone:

- ``email``: a name, ``@`` and a domain of at least two parts.
- ``ip``: four numbers of at most 255, joined by points.
- ``card``: 13 to 19 digits, single spaces or hyphens between them, with a valid check digit.
- ``phone``: ``+`` and 9 to 15 digits, with spaces, brackets, points and hyphens.

They are the seeds from which the rest is learned. Every identifier, whether it has a
strict form or only looks like one (six digits or more, or an ``@``), is linked with the
words before it. In each round a context is scored by how many of the distinct identifiers
that follow it are known to be of one kind, and the identifiers that follow a context with
a high score become known, at that score. Identifiers learned this way are then marked
wherever they occur, for instance a number after "call me at" that lacks its country code.

Everything is built from column functions. Texts are read once; what is learned from is a
small table of identifiers and contexts. Contexts count distinct identifiers, so copies of
a document teach nothing, and each is summed up inside tasks before it is shuffled.

Defined results: a null text is empty. Positions count code points, ends exclusive. Places
of one kind do not overlap; a card's digits can also be part of a phone number. Learned
places overlap none that have a strict form. Very long texts are read in linear time. Rows
repeated under one id are marked one by one. The empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats, and starts only where a run of letters or digits starts (or the last
# match ended), keep the search linear. They find what the plain patterns find.
_EMAIL_NAME, _EMAIL_PART = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_EMAIL_NAME})){_EMAIL_NAME}++@{_EMAIL_PART}++(?:\.{_EMAIL_PART}++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
VALID_IP = rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"

#: What an identifier may look like. The end of a longer word is taken along, to tell it from a number.
_WORD = r"[^\x20\x09-\x0D@,;:\"'()<>\[\]]"
LOOSE_EMAIL = rf"(?<!{_WORD})[\p{{L}}\p{{N}}]{_WORD}*+@{_WORD}*[\p{{L}}\p{{N}}]"
LOOSE_NUMBER = r"[+(]?[0-9](?:[ ().-]*+[0-9]){5,}+(?:[._%+-]*+[\p{L}\p{N}@_][^\x20\x09-\x0D]*+)?+"
NUMBER_ONLY = r"\A[+(]?[0-9 ().-]+\z"
GLUED = r"[\p{L}\p{N}._%+@-]\z"

#: Characters before an identifier in which its context is looked for.
CONTEXT = 80
#: A context is trusted if so many distinct identifiers of a kind follow it, and they are this share of all.
MIN_KNOWN = 5
MIN_SHARE = 0.8
ROUNDS = 3

#: Values summed up one by one at a time.
_RUN = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(values: Column) -> Column:
    """The sum of each value of a non-empty array and all before it.

    A fold copies what it has gathered at every step, so the values are summed in short
    runs, and then the runs.
    """

    def summed(part: Column) -> Column:
        return F.aggregate(
            part,
            F.array().cast("array<int>"),
            lambda done, value: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + value)),
        )

    def joined(runs: Column) -> Column:
        ends = summed(F.transform(runs, lambda run: F.element_at(run, -1)))
        return F.flatten(F.zip_with(runs, ends, lambda run, end: F.transform(run, lambda x: x + end - F.element_at(run, -1))))

    def in_runs(whole: Column) -> Column:
        count = F.floor((F.size(whole) - 1) / _RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), count), lambda i: summed(F.slice(whole, i * _RUN + 1, F.lit(_RUN))))

    return _bound(_bound(values, in_runs), joined)


def _located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``start, end, value``, and ``before``, the characters in front of them."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )

    def placed(parts: Column) -> Column:
        ends = _running_sums(
            F.transform(parts, lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["value"]), F.lit(0)))
        )
        return F.zip_with(
            parts,
            ends,
            lambda part, end: F.struct(
                (end - F.char_length(part["value"])).alias("start"),
                end.alias("end"),
                part["value"].alias("value"),
                F.right(part["gap"], F.lit(CONTEXT)).alias("before"),
            ),
        )

    # Behind the last match is a gap without a value.
    return F.filter(_bound(parts, placed), lambda place: place["value"].isNotNull())


def _valid_card(value: Column) -> Column:
    digits = F.translate(value, " -", "")
    # From the right, every other digit is doubled, and the digits of the result are added.
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    worth = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(doubled, d.cast("int"))),
    )
    total = F.aggregate(worth, F.lit(0), lambda a, b: a + b)
    return F.when(F.char_length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _valid_phone(value: Column) -> Column:
    return F.char_length(F.translate(value, "+ ().-", "")).between(9, 15)


def _strict_kind(value: Column) -> Column:
    """Kind of an identifier that has a strict form as a whole, ``part`` if a part of it has one, or null."""
    cards = F.regexp_extract_all(value, F.lit(CARD), 0)
    addresses = F.regexp_extract_all(value, F.lit(IP), 0)
    return (
        F.when(value.contains("@"), F.when(value.rlike(rf"\A(?:{EMAIL})\z"), "email").when(value.rlike(EMAIL), "part"))
        .when(value.startswith("+") & _valid_phone(value), "phone")
        .when(value.rlike(VALID_IP), "ip")
        .when(value.rlike(rf"\A{CARD}\z") & _valid_card(value), "card")
        .when(F.exists(cards, _valid_card) | F.exists(addresses, lambda found: found.rlike(VALID_IP)), "part")
    )


def strict_spans(text: Column) -> Column:
    """Personal data of strict form in ``text``: an array of ``kind, start, end``, by kind and start."""
    digit = text.rlike("[0-9]")
    kinds: dict[str, tuple[Column, str, Callable[[Column], Column]]] = {
        "email": (text.contains("@"), EMAIL, lambda value: F.lit(True)),
        "ip": (digit, IP, lambda value: value.rlike(VALID_IP)),
        "card": (digit, CARD, _valid_card),
        "phone": (text.contains("+"), PHONE, _valid_phone),
    }
    found = []
    for kind, (possible, pattern, valid) in kinds.items():
        places = F.filter(_located(text, pattern), lambda place: valid(place["value"]))
        spans = F.transform(places, lambda place: F.struct(F.lit(kind).alias("kind"), place["start"], place["end"]))
        found.append(F.when(possible, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return F.concat(*found)


def _contexts(before: Column) -> Column:
    """The last word before an identifier, and the last two."""
    words = F.split(F.lower(F.trim(F.regexp_replace(before, r"[\x20\x09-\x0D]+", " "))), " ")
    last, both = F.element_at(words, -1), F.array_join(F.slice(words, -2, 2), " ")
    return F.when(last == "", F.array().cast("array<string>")).when(F.size(words) > 1, F.array(last, both)).otherwise(F.array(last))


def learn_identifiers(identifiers: DataFrame, min_known: int = MIN_KNOWN, min_share: float = MIN_SHARE, rounds: int = ROUNDS) -> DataFrame:
    """Kinds of identifiers that have none, from the contexts they share with others.

    ``identifiers`` has ``value``, ``kind`` (null: not known) and ``before`` for each place.
    Returns ``value, kind, score``.
    """
    links = saved(
        identifiers.select(F.explode(_contexts(F.col("before"))).alias("context"), "value", "kind").distinct(), "identifier-contexts"
    )
    learned = links.sparkSession.createDataFrame([], "value string, learned_kind string, score double")
    for _ in range(rounds):
        known = links.join(learned, "value", "left").select(
            "context",
            F.coalesce("kind", "learned_kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
        )
        sums = [F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in KINDS]
        best = F.greatest(*[F.struct(F.coalesce(kind, F.lit(0.0)).alias("known"), F.lit(kind).alias("kind")) for kind in KINDS])
        contexts = known.groupBy("context").agg(F.count(F.lit(1)).alias("n"), *sums).select("context", "n", best.alias("best"))
        trusted = contexts.select(
            "context", F.col("best.kind").alias("learned_kind"), (F.col("best.known") / F.col("n")).alias("score")
        ).filter((F.col("best.known") >= min_known) & (F.col("score") >= min_share))
        followers = links.filter("kind IS NULL").join(trusted, "context")
        choice = F.max(F.struct("score", "learned_kind"))
        learned = saved(
            followers.groupBy("value").agg(choice.alias("best")).select("value", "best.learned_kind", "best.score"),
            "learned-identifiers",
        )
    return learned.withColumnRenamed("learned_kind", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of personal data in every text.

    Columns: ``doc_id``; ``strict``, those of strict form; and ``learned``, those found by
    context. Both are arrays of ``kind, start, end``, by kind as listed above and start.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    loose = F.when(text.rlike("[0-9@]"), _located(text, f"{LOOSE_EMAIL}|{LOOSE_NUMBER}"))
    found = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            strict_spans(text).alias("strict"),
            loose.alias("loose"),
        ),
        "personal-data",
    )
    places = found.select("row", F.explode("loose").alias("place")).select("row", "place.*")
    alone = F.col("value").contains("@") | F.col("value").rlike(NUMBER_ONLY)
    identifiers = saved(
        places.filter(alone & ~F.col("before").rlike(GLUED))
        .withColumn("kind", _strict_kind(F.col("value")))
        .filter(~F.col("kind").eqNullSafe("part")),
        "identifiers",
    )
    learned = learn_identifiers(identifiers)
    order = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    spans = (
        identifiers.filter("kind IS NULL")
        .drop("kind")
        .join(learned, "value")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("places"))
        .select("row", F.transform("places", lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).alias("learned"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(spans, "row", "left").select("doc_id", "strict", F.coalesce("learned", none).alias("learned"))
