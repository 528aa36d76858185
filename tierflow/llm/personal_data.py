"""Finding and redacting personal data.

Plain patterns with checks find what is written in the usual way.  Looser ones then propose
everything that could be personal data in another form, and boosted trees decide from its
format and the words before it.  All of it runs as column expressions in one pass over the texts.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import whole_text

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behinds keep every pattern linear on very long texts; the
# matches are those of the plain forms.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# What else might be personal data: spelled-out addresses, and numbers in groups.
_SPELLED_EMAIL = r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,40}+ ?[(\[]at[)\]] ?[a-z0-9-]{2,40}+(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]{2,20}+){1,4}+"
_SHORT_CARD = r"(?<![0-9A-Za-z+.,/=_-])[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{3,5}(?![0-9A-Za-z/=_-])"
_LOCAL_PHONE = r"(?<![0-9A-Za-z+.,/=_-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}+(?![0-9A-Za-z/=_-])"

_PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|telefon|call|fax|mobile|cell|whatsapp|sms|dial|ring|handy|móvil|portable)\b[^0-9]*$"
_CARD_WORDS = r"(?i)\b(?:card|visa|amex|mastercard|credit|debit|karte|tarjeta|carte)\b[^0-9]*$"
_OTHER_WORDS = r"(?i)\b(?:order|invoice|no|id|ref|isbn|issn|version|year|date|page|pages|ticket|serial|total|price|score|room|from|since|between)\b[^0-9]*$"
_CONTEXT_CHARS = 24

_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, without overlap: start, end (exclusive, in code points) and value."""

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)

        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.char_length(F.get(done["between"], i))
            value = F.get(found, i)
            end = start + F.char_length(value)
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"), done["between"].alias("between"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"), between.alias("between"))
        return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, add)["spans"]).otherwise(F.array().cast(_SPANS))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """For each kind, the spans in the usual notation that pass their check."""
    has = lambda sign, spans: F.when(F.contains(text, F.lit(sign)), spans).otherwise(F.array().cast(_SPANS))
    card = lambda s: _with(_digits(s["value"]), lambda d: F.when(F.char_length(d).between(16, 19), luhn(d)).otherwise(False))
    return {
        "email": has("@", matches(text, _EMAIL)),
        "ip": has(".", F.filter(matches(text, _IP), lambda s: s["value"].rlike(_VALID_IP))),
        "card": F.filter(matches(text, _CARD), card),
        "phone": has("+", F.filter(matches(text, _PHONE), lambda s: F.char_length(_digits(s["value"])).between(8, 15))),
    }


def proposals(text: Column) -> dict[str, Column]:
    """For each kind, spans that may be personal data in another notation; those of different kinds can overlap."""
    spelled = F.lower(text).rlike(r"[(\[]at[)\]]")
    return {
        "email": F.when(spelled, matches(text, _SPELLED_EMAIL)).otherwise(F.array().cast(_SPANS)),
        "card": matches(text, _SHORT_CARD),
        "phone": F.filter(matches(text, _LOCAL_PHONE), lambda s: F.char_length(_digits(s["value"])).between(7, 15)),
    }


def features(kind: str, value: Column, before: Column) -> Column:
    """Format of a proposed span, and what the words before it speak of."""
    number = lambda condition: condition.cast("double")
    return F.array(
        F.lit(float(KINDS.index(kind))),
        F.char_length(_digits(value)).cast("double"),
        F.char_length(F.regexp_replace(value, "[0-9A-Za-z]", "")).cast("double"),
        number(_with(_digits(value), lambda d: F.when(F.char_length(d) > 0, luhn(d)).otherwise(False))),
        number(value.rlike(r"^\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$")),
        number(value.rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:$|[^0-9])")),
        number(value.startswith("(")),
        number(before.rlike(_PHONE_WORDS)),
        number(before.rlike(_CARD_WORDS)),
        number(before.rlike(_OTHER_WORDS)),
    )


def examples(n: int = 1_500, seed: int = 5) -> list[dict]:
    """Made-up spans with the words before them, labelled as personal data (1) or not (0)."""
    rng = random.Random(seed)
    digits = lambda form: "".join(rng.choice("0123456789") if c == "#" else c for c in form)

    def card(valid: bool) -> str:
        body = rng.choice(["34", "37", "36"]) + digits("############")
        total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(body)))
        full = body + str((-total + (0 if valid else rng.randint(1, 9))) % 10)
        return rng.choice([full, f"{full[:4]} {full[4:10]} {full[10:]}"])

    plain, phone, paid = ["we saw ", "and the ", "", "with "], ["call ", "phone: ", "Tel. ", "my mobile is ", "fax "], ["card ", "Visa: ", "credit card no. "]
    other = ["order ", "invoice ", "ref ", "from ", "pages ", "ISBN ", "ticket ", "since "]
    makers = [
        lambda: ("phone", digits(rng.choice(["(###) ###-####", "###-###-####", "###.###.####"])), rng.choice(plain + phone), 1),
        lambda: ("phone", digits(rng.choice(["### ####", "0## #### ####", "0### ######", "## ## ## ## ##"])), rng.choice(phone), 1),
        lambda: ("phone", digits(rng.choice(["### ####", "## ### ###", "#### ####", "##### #####", "###-####"])), rng.choice(plain + other), 0),
        lambda: ("phone", digits(rng.choice(["20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19## 20##", "20##-20##"])), rng.choice(plain + other + phone), 0),
        lambda: ("phone", digits(rng.choice(["###-##-#####-#", "### ### ### ###", "###-###-####"])), rng.choice(other), 0),
        lambda: ("card", card(True), rng.choice(plain + paid), 1),
        lambda: ("card", card(False), rng.choice(plain + other + paid), 0),
        lambda: ("card", card(True), rng.choice(other), 0),
        lambda: ("email", rng.choice(["ann", "j.doe", "info"]) + rng.choice([" (at) ", "[at]", "(at)"]) + rng.choice(["mail", "example"]) + rng.choice([".org", " (dot) com", "[dot]net"]), rng.choice(plain), 1),
    ]
    return [dict(zip(("kind", "value", "before", "label"), makers[i % len(makers)]())) for i in range(n)]


def train(spark: SparkSession, least_precision: float = 0.98) -> Callable[[Column], Column]:
    """Fits the trees on made-up examples; returns the test that a span's features must pass.

    The threshold is the lowest at which, on every third example held out, this share of the
    accepted spans is personal data.
    """
    rows = F.explode(F.from_json(F.lit(json.dumps(examples())), "array<struct<kind:string,value:string,before:string,label:double>>"))
    made = spark.range(0, 1, 1, 1).select(rows.alias("row")).select("row.*")
    by_kind = F.coalesce(*(F.when(F.col("kind") == k, features(k, F.col("value"), F.col("before"))) for k in KINDS))
    known = made.select("label", by_kind.alias("features"), (F.pmod(F.xxhash64("kind", "value", "before"), F.lit(3)) == 0).alias("held_out"))
    fitting = known.where("NOT held_out").select("label", array_to_vector("features").alias("features"))
    score = as_column(GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(fitting))
    held_out = known.where("held_out").select("label", score(F.col("features")).alias("score")).orderBy(F.desc("score")).collect()
    threshold, right = float("inf"), 0.0
    for n, row in enumerate(held_out, 1):
        right += row.label
        if right / n >= least_precision and (n == len(held_out) or held_out[n].score < row.score):
            threshold = row.score
    return lambda found: score(found) >= threshold


def as_column(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The trees' margin as an expression over an array of features, to be used inside other expressions."""

    def branch(node, found: Column) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(found, F.lit(split.featureIndex())) <= split.threshold(), branch(node.leftChild(), found)).otherwise(branch(node.rightChild(), found))

    roots = [tree._call_java("rootNode") for tree in model.trees]
    return lambda found: sum((weight * branch(root, found) for root, weight in zip(roots, model.treeWeights)), F.lit(0.0))


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``base`` and ``spans`` to ``docs``: arrays of (kind, start, end), ordered by kind, then start.

    ``base`` has what is written in the usual notation; ``spans`` adds the proposed spans that
    the trees accept and that overlap neither a base span nor an accepted one of an earlier
    kind.  Positions are code points, the end exclusive.  Null and empty texts have none.
    """
    accept = train(docs.sparkSession)
    text = whole_text(text_col)
    tag = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.concat(*(tag(kind, spans) for kind, spans in base_spans(text).items()))
    overlaps = lambda spans, s: F.exists(spans, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))

    def with_accepted(kind: str, proposed: Column, taken: Column) -> Column:
        before = lambda s: F.substring(text, F.greatest(s["start"] - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(_CONTEXT_CHARS)))
        free = lambda t: F.filter(proposed, lambda s: ~overlaps(t, s) & _with(features(kind, s["value"], before(s)), accept))
        return _with(taken, lambda t: F.concat(t, tag(kind, free(t))))

    def extended(taken: Column) -> Column:
        for kind, proposed in proposals(text).items():
            taken = with_accepted(kind, proposed, taken)
        return taken

    order = F.array(*map(F.lit, KINDS))
    ranked = lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    in_order = lambda spans: F.transform(F.array_sort(F.transform(spans, ranked)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    has_signs = text.rlike(r"[0-9@]|(?i)[(\[]at[)\]]")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn("base", F.when(has_signs, base).otherwise(none)).withColumn(
        "spans", F.when(has_signs, in_order(_with(F.col("base"), extended))).otherwise(none)
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        kept = F.when(s["start"] < done["at"], done["text"]).otherwise(new)
        return F.struct(kept.alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, begin, step, rest)).otherwise(text)
