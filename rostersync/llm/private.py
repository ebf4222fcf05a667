"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Spans in a strict form always count.  Looser forms (numbers written without a country code,
addresses spelled out to fool harvesters) are candidates: labelers vote on every span by its
form, by lists of known values and by the words before it; expectation maximisation tells
how reliable each labeler is; and a classifier trained on the outcome decides.  Long numbers
that fail the checks of every form (order numbers, mistyped cards, versions) are its examples
of what is no personal data.  Everything that touches texts is column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the look-behinds find the same spans as plain ones would, but do not
# try every start within a long run of letters or digits.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}
# What a text must hold for the pattern to be tried at all.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Common top-level domains, card issuers' first digits, and network parts in public use.
_KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|au|jp|br|in|ch|at|be|se|no)$",
    "ip": r"^(?!0*(?:0|10|127|22[4-9]|2[3-9][0-9])\.)",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
_FOR = {
    "email": r"(?i)(?:e-?mail|write|contact|reach)\W+(?:\w+\W+){0,2}$",
    "ip": r"(?i)(?:\bip|address|host|server|from)\W+(?:\w+\W+){0,2}$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit|payment)\W+(?:\w+\W+){0,2}$",
    "phone": r"(?i)(?:phone|tel|telephone|mobile|cell|call|fax|dial|contact|reach)\W+(?:\w+\W+){0,2}$",
}
_AGAINST = r"(?i)(?:isbn|order|invoice|part|item|ref|reference|version|serial|model|no|id)\W+$"
_LABELERS = ["form", "known", "context"]
_FEATURES = [*_LABELERS, "word", "beside"]
# Before any span is seen, labelers count as right more often than wrong: so many spans that
# are and that are not personal data for each vote.
_TRUST = {1: (4, 1), 0: (2, 2), -1: (1, 4)}
# A number that fails its checks is an example if it has so many digits; words before spans share so many places.
_LEAST_DIGITS, _WORD_PLACES = 7, 256


@dataclass
class SpanModel:
    """Log-odds that a span is personal data, by family of kinds, feature and value."""

    weight: dict[tuple[str, str, int], float] = field(default_factory=dict)


def _found(text: Column, kind: str, pattern: str, strict: bool, needs: str) -> Column:
    """All leftmost matches that do not overlap, as structs of place, value and what stands before.

    The stretches between matches give the places; lengths are in code points.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs:
        values = F.when(F.contains(text, F.lit(needs)), values).otherwise(F.array().cast("array<string>"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,strict:boolean>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.substring_index(part["between"], " ", -4).alias("before"), F.lit(strict).alias("strict"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(found: Column) -> Column:
        parts = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda between, value: F.struct(between.alias("between"), value.alias("value")))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])

    # The one-element array names the matches, so that they are looked for once.
    return F.flatten(F.transform(F.filter(F.array(values), lambda x: F.size(x) > 0), placed))


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when((span["kind"] == "phone") & span["strict"], F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _by_kind(span: Column, patterns: dict[str, str], text: Column) -> Column:
    match = F.lit(False)
    for kind in KINDS:
        match = F.when(span["kind"] == kind, text.rlike(patterns[kind])).otherwise(match)
    return match


def _family(kind: Column) -> Column:
    """Numbers of all kinds are told from other numbers by the same signs."""
    return F.when(kind == "email", "address").otherwise("number")


def _features(span: Column) -> list[Column]:
    """The labelers' votes (1 for, -1 against, 0 none) and what else the classifier looks at, in _FEATURES' order."""
    value, before = span["value"], span["before"]
    return [
        F.when(~span["strict"], 0).when(_valid(span), 1).otherwise(-1),
        F.when(_by_kind(span, _KNOWN, value), 1).otherwise(-1),
        F.when(before.rlike(_AGAINST), -1).when(_by_kind(span, _FOR, before), 1).otherwise(0),
        F.pmod(F.xxhash64(F.lower(F.regexp_extract(before, r"(\w+)\W*$", 1))), F.lit(_WORD_PLACES)).cast("int"),
        F.when(before.rlike(r"[A-Za-z0-9]$"), 1).otherwise(0),
    ]


def _strict(text: Column) -> Column:
    """All matches of the strict forms, whether they pass their checks or not."""
    return F.concat(*[_found(text, kind, STRICT[kind], True, _NEEDS[kind]) for kind in KINDS])


def _loose(text: Column) -> Column:
    return F.concat(_found(text, "email", LOOSE["email"], False, "at"), _found(text, "phone", LOOSE["phone"], False, ""))


def candidates(text: Column) -> Column:
    """Valid strict spans of a text and loose ones that overlap none of them, by kind and place."""
    text = F.coalesce(text, F.lit(""))
    strict, loose = F.filter(_strict(text), _valid), _loose(text)

    def merged(found: Column) -> Column:
        apart = F.filter(found["loose"], lambda x: ~F.exists(found["strict"], lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
        return F.concat(found["strict"], apart)

    return F.transform(F.array(F.struct(strict.alias("strict"), loose.alias("loose"))), merged)[0]


def _examples(text: Column) -> Column:
    """What the classifier learns from: strict spans, loose ones, and long numbers that fail their checks."""
    text = F.coalesce(text, F.lit(""))

    def telling(span: Column) -> Column:
        long = F.length(F.regexp_replace(span["value"], "[^0-9]", "")) >= _LEAST_DIGITS
        return long | (span["kind"] == "ip") | (span["kind"] == "email")

    return F.concat(F.filter(_strict(text), telling), _loose(text))


def _estimate(votes: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """The probability that spans with given votes are personal data, by expectation maximisation.

    Each labeler has, for spans that are and that are not, a probability of each of its votes.
    The form's vote counts double at the start, since it rests on checks of the whole value.
    """
    true = {v: min(0.95, max(0.05, 0.5 + (v[0] + sum(v)) / 8)) for v in votes}
    for _ in range(rounds):
        all_yes = sum(n * true[v] for v, n in votes.items())
        all_no = sum(votes.values()) - all_yes
        odds = {v: math.log((all_yes + 1) / (all_no + 1)) for v in votes}
        for labeler in range(len(_LABELERS)):
            for vote, (yes, no) in _TRUST.items():
                own = [v for v in votes if v[labeler] == vote]
                weight = _log_odds(sum(votes[v] * true[v] for v in own), sum(votes[v] * (1 - true[v]) for v in own), all_yes, all_no, yes, no)
                for v in own:
                    odds[v] += weight
        true = {v: 1 / (1 + math.exp(-max(-30, min(30, x)))) for v, x in odds.items()}
    return true


def _log_odds(yes: float, no: float, all_yes: float, all_no: float, trust_yes: float, trust_no: float) -> float:
    """How much a vote speaks for personal data, from how often it is given and what was trusted before."""
    trusted = sum(x for x, _ in _TRUST.values())
    return math.log((yes + trust_yes) / (all_yes + trusted)) - math.log((no + trust_no) / (all_no + trusted))


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Train the classifier on the spans of all texts, and on long numbers that fail their checks.

    It judges loose spans alone, so it leaves out the form's vote and how common strict spans
    are.  The driver gets one count per combination of votes and features, whose number is
    bounded.  Without any example, votes weigh what labelers are trusted with beforehand.
    """
    spans = docs.select(F.explode(_examples(F.col(text_col))).alias("span")).select(_family(F.col("span.kind")).alias("family"), *[
        column.alias(name) for name, column in zip(_FEATURES, _features(F.col("span")))])
    counts = spans.groupBy("family", *_FEATURES).count().collect()
    model, judges = SpanModel(), len(_LABELERS)
    for family in ("address", "number"):
        own = [(tuple(row[name] for name in _FEATURES), row["count"]) for row in counts if row["family"] == family]
        votes: dict[tuple, float] = {}
        for features, n in own:
            votes[features[:judges]] = votes.get(features[:judges], 0) + n
        true = _estimate(votes)
        all_yes = sum(n * true[v] for v, n in votes.items())
        all_no = sum(votes.values()) - all_yes
        for i, name in enumerate(_FEATURES[1:], 1):
            sums = {vote: [0.0, 0.0] for vote in _TRUST} if i < judges else {}
            for x, n in own:
                here = sums.setdefault(x[i], [0.0, 0.0])
                here[0] += n * true[x[:judges]]
                here[1] += n * (1 - true[x[:judges]])
            for value, (yes, no) in sums.items():
                # Words seldom seen say little.
                model.weight[family, name, value] = _log_odds(yes, no, all_yes, all_no, *_TRUST[value]) if i < judges else math.log(
                    (yes / (all_yes + 1) + 0.02) / (no / (all_no + 1) + 0.02))
    return model


def private_spans(text: Column, model: SpanModel) -> Column:
    """Personal data of a text: structs of kind, start, end (code points, end exclusive) and strict, by kind and start.

    Strict spans are all there; loose ones if the model finds them more likely than not.
    A null text has none.
    """
    weights = [F.lit(x) for (family, name, value), weight in sorted(model.weight.items()) for x in (f"{family} {name} {value}", weight)]

    def likely(span: Column) -> Column:
        if not weights:
            return F.lit(False)
        score = F.lit(0.0)
        for name, value in list(zip(_FEATURES, _features(span)))[1:]:
            score = score + F.coalesce(F.element_at(F.create_map(*weights), F.concat_ws(" ", _family(span["kind"]), F.lit(name), value)), F.lit(0.0))
        return F.coalesce(score > 0, F.lit(False))

    kept = F.filter(candidates(text), lambda span: span["strict"] | likely(span))
    order = F.array(*map(F.lit, KINDS))
    placed = F.transform(kept, lambda x: F.struct(F.array_position(order, x["kind"]).alias("rank"), x["start"].alias("start"), x["end"].alias("end"),
                                                  x["kind"].alias("kind"), x["strict"].alias("strict")))
    return F.transform(F.array_sort(placed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["strict"].alias("strict")))


def redacted(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind in angle brackets; overlapping spans give one mark."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        more = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["parts"], more).alias("parts"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts")))

    rest = F.aggregate(ordered, begin, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
