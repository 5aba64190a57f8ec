"""Personal data: exact patterns, and boosted trees for what looks like it.

Patterns with checks (address parts, card check digits, phone lengths) always count. Broader
generators also propose every long digit group and every mail address, written out or not; proposals
may overlap each other and the patterns. Gradient-boosted trees score them by format and context.

Their examples come from the texts themselves. Proposals that the pattern of their kind confirms are
positive. The others are unlabelled: no feature shows the mark that the pattern asks for (such as a
phone number's plus sign), so those that lack only the mark score like the confirmed ones. Counts over
all proposals by score then tell how many unconfirmed ones are right: where proposals look best, the
confirmed share shows how often the mark is missing, and that holds at every score. Each kind's limit is
the lowest score from which enough of the unconfirmed proposals are right.

Everything runs in Spark's own functions. Patterns use possessive quantifiers and start only
where a run of characters starts, so long runs cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap condition without which a text can't match.
NEEDS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": lambda text: text.contains("+"),
}
# Proposals: digit groups with up to two marks between digits, and addresses with "at" as a sign or in words.
PROPOSALS = {
    "phone": r"(?:(?<![0-9])|\G)\(?[0-9](?:[().\x20/-]{0,2}+[0-9]){6,18}+",
    "email": r"(?i)(?:(?<![a-z0-9._%+-])|\G)[a-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[a-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)++",
}
PROPOSAL_NEEDS = {"phone": NEEDS["card"], "email": lambda text: text.contains("@") | text.rlike(r"(?i)[\[(]at[\])]")}

# The trees learn from at most so many proposals, and must be right in so many of a hundred cases.
TRAINING_ROWS = 20_000
PRECISION_PERCENT = 98
# A kind needs so many confirmed proposals, and most of its best ones confirmed, for a limit.
MIN_CONFIRMED = 50
CONTEXT = 24
# Matches whose places are added up at a time: lists are copied for each match.
STEP = 256

_SPAN = "array<struct<start: int, end: int, value: string, before: string, after: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans(text: Column, pattern: str, needed: Column) -> Column:
    """All matches where ``needed`` holds: (start, end, value) in code points, and the text around them.

    ``before`` and ``after`` reach up to ``CONTEXT`` characters, but not beyond other matches.
    """
    empty = F.array().cast(_SPAN)

    def matches(pieces: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda value, k: F.struct(
            value.alias("value"), F.length(F.get(pieces, k)).alias("gap"), F.right(F.get(pieces, k), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(pieces, k + 1), F.lit(CONTEXT)).alias("after")))

    def moved(at: Column, m: Column) -> Column:
        return at + m["gap"] + F.length(m["value"])

    def placed(some: Column, start: Column) -> Column:
        return F.aggregate(some, F.struct(start.alias("at"), empty.alias("found")), lambda state, m: F.struct(
            moved(state["at"], m).alias("at"),
            F.concat(state["found"], F.array(F.struct(
                (state["at"] + m["gap"]).alias("start"), moved(state["at"], m).alias("end"), m["value"].alias("value"),
                m["before"].alias("before"), m["after"].alias("after")))).alias("found")), lambda state: state["found"])

    def in_steps(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / STEP).cast("int")), lambda k: F.slice(found, k * STEP + 1, STEP))

    def starts(steps: Column) -> Column:
        return F.aggregate(steps, F.array(F.lit(0)), lambda ends, step: F.concat(
            ends, F.array(F.aggregate(step, F.element_at(ends, -1), moved))))

    found = _let(F.split(text, pattern, -1), lambda pieces: _let(matches(pieces), lambda found: _let(
        in_steps(found), lambda steps: _let(starts(steps), lambda at: F.flatten(
            F.transform(steps, lambda step, k: placed(step, F.get(at, k))))))))
    return F.when(needed, found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check-digit test of payment cards."""
    places = F.transform(F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), 0), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & luhn_valid(value)
    return F.length(_digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def _named(span: Column, kind: str) -> list[Column]:
    return [F.lit(KINDS.index(kind)).alias("order"), span["start"].alias("start"), span["end"].alias("end"),
            F.lit(kind).alias("kind")]


def _checked(text: Column, kind: str) -> Column:
    matches = spans(text, PATTERNS[kind], NEEDS[kind](text))
    return F.transform(F.filter(matches, lambda m: _holds(kind, m["value"])), lambda m: F.struct(*_named(m, kind)))


def _proposed(text: Column, kind: str) -> Column:
    return F.transform(spans(text, PROPOSALS[kind], PROPOSAL_NEEDS[kind](text)),
                       lambda m: F.struct(*_named(m, kind), _features(m).alias("features")))


def _features(span: Column) -> Column:
    value = F.regexp_replace(F.regexp_replace(span["value"], r"(?i)\x20?[\[(]at[\])]\x20?", "@"), r"(?i)\x20?[\[(]dot[\])]\x20?", ".")
    # The pattern's own mark is taken away: the trees shall find numbers that lack it.
    before, after = F.regexp_replace(span["before"], r"\+$", ""), span["after"]

    def count(pattern: str) -> Column:
        return F.size(F.split(value, pattern, -1)) - 1

    def flag(condition: Column) -> Column:
        return condition.cast("int")

    return F.array(*(c.cast("double") for c in (
        F.length(_digits(value)), F.length(value), count(r"\("), count(r"\."), count("-"), count(r"\x20"), count("/"),
        F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)), F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)),
        F.length(F.regexp_extract(value, "([0-9]+)$", 1)), flag(luhn_valid(value)), flag(value.contains("@")),
        flag(before.rlike(r"[\p{L}_]$")), flag(before.rlike("[\"'=:]\\x20?$")), flag(before.rlike(r"[.,][0-9]*$")),
        flag(after.rlike(r"^[\p{L}_]")), flag(after.rlike("^[\"'%]")),
        flag(before.rlike(r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|card)")))))


def _spans_met(marks: DataFrame, *within: str) -> Column:
    """Whether a span overlaps a pattern's span in the same ``within``, from running ends and starts."""
    each, held = Window.partitionBy(*within), F.col("held")
    ends = F.max(F.when(held, F.col("end"))).over(each.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    # Later starts are those before it in falling order: frames that only grow take linear time.
    starts = F.min(F.when(held, F.col("start"))).over(each.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1))
    return F.coalesce(ends > F.col("start"), F.lit(False)) | F.coalesce(starts < F.col("end"), F.lit(False))


def score_limits(counts: list[tuple[str, int, int, int]]) -> dict[str, int]:
    """The lowest score for each kind from which unconfirmed proposals are right often enough.

    ``counts`` has kind, score, confirmed and unconfirmed proposals. Among the best proposals all count as
    right, so their unconfirmed share tells how often the mark is missing; further down more unconfirmed
    ones than that, and than chance explains, are wrong. Kinds without a limit are left out.
    """
    limits = {}
    for kind in {c[0] for c in counts}:
        own = sorted(((s, yes, no) for k, s, yes, no in counts if k == kind), reverse=True)
        confirmed, unconfirmed = (np.cumsum([c[k] for c in own]) for k in (1, 2))
        if confirmed[-1] < MIN_CONFIRMED:
            continue
        # The best proposals: from the highest score down to where half of the confirmed ones are.
        best = int(np.argmax(2 * confirmed >= confirmed[-1]))
        missing = unconfirmed[best] / confirmed[best]
        if 0 < missing <= 1:
            right = confirmed * missing
            good = np.flatnonzero(PRECISION_PERCENT * unconfirmed <= 100 * (right + 2 * np.sqrt(right)))
            limits[kind] = own[max(best, good[-1])][0]
    return limits


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` of every row: arrays of (kind number, start, end, kind).

    ``base`` has the patterns' spans and ``found`` all, by kind as in ``KINDS``, then start; spans of
    different kinds may overlap. A null or empty text has none, and repeated rows are each searched.
    Without confirmed and unconfirmed proposals no trees are grown, and only the patterns count.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(_checked(text, kind) for kind in KINDS))
    proposed = F.concat(*(_proposed(text, kind) for kind in PROPOSALS))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"),
                              proposed.alias("proposed")), "personal-data")

    spans_of = [rows.select("row", "doc_id", F.explode(column).alias("s")).select(
        "row", "doc_id", "s.order", "s.start", "s.end", "s.kind", features.alias("f"), F.lit(held).alias("held"))
        for column, features, held in (("base", F.lit(None).cast("array<double>"), True), ("proposed", F.col("s.features"), False))]
    marks = spans_of[0].unionByName(spans_of[1])
    # Proposals on top of another kind's pattern are found already.
    candidates = (marks.withColumn("confirmed", _spans_met(marks, "row", "order")).withColumn("met", _spans_met(marks, "row"))
                  .where("not held and (confirmed or not met)"))
    size = 18
    candidates = stored(candidates.select("row", "doc_id", "order", "start", "end", "kind", F.col("confirmed").cast("int").alias("label"),
                                          *(F.col("f")[k].alias(f"f{k}") for k in range(size))), "proposed-spans")
    vectors = VectorAssembler(inputCols=[f"f{k}" for k in range(size)], outputCol="features").transform(candidates)
    sample = stored(vectors.select("label", "features", F.xxhash64("doc_id", "start", "end").alias("draw"))
                    .orderBy("draw", "label").limit(TRAINING_ROWS), "training-spans")
    all_found = F.col("base")
    if sample.select("label").distinct().count() == 2:
        model = GBTClassifier(labelCol="label", maxIter=8, maxDepth=4, minInstancesPerNode=20, minInfoGain=0.02, seed=1).fit(sample)
        score = F.round(100 * vector_to_array("probability")[1]).cast("int").alias("score")
        scored = stored(model.transform(vectors).select("row", "order", "start", "end", "kind", "label", score), "scored-spans")
        counts = scored.groupBy("kind", "score").agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()
        accepted = F.lit(False)
        for kind, limit in score_limits([tuple(c) for c in counts]).items():
            accepted = accepted | ((F.col("kind") == kind) & (F.col("score") >= limit))
        added = (scored.where("label = 0").where(accepted).groupBy("row")
                 .agg(F.collect_list(F.struct("order", "start", "end", "kind")).alias("added")))
        rows = rows.join(added, "row", "left")
        all_found = F.concat("base", F.coalesce("added", F.array().cast("array<struct<order: int, start: int, end: int, kind: string>>")))
    return rows.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(all_found).alias("found"))
