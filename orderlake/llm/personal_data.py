"""Find personal data with labelling rules whose reliability is learned from the data itself.

Patterns propose candidate spans. Three labellers vote on each: its strict
format, lists of known prefixes and domains, and the words before it.
Expectation-maximisation over the counts of vote patterns estimates how far
each labeller can be trusted, which gives every pattern a probability of being
personal. A logistic classifier learns these from votes, kind and length and
decides on each span. Addresses, card and phone numbers in their exact form
are always reported.

Candidates, votes and scores are column expressions in the documents' own
rows; only the counts of vote patterns, a few hundred rows, leave them.

Defined results: NULL and empty texts have no spans. Positions count code
points. Without candidates there is no classifier and nothing to decide.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import unused

# The exact kinds, then those that only the classifier accepts; spans with the same start are in this order.
EXACT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*EXACT_KINDS, "account", "national_id", "iban", "person")

# Possessive repeats and the look-behinds keep the search linear on long runs.
# A match may also begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Groups of four, of which the last may be shorter; Norway's 15 characters are the fewest.
IBAN = r"[A-Z]{2}[0-9]{2}(?:(?: ?[A-Z0-9]{4}){3,7}(?: ?(?=[A-Z]*[0-9])[A-Z0-9]{1,3})?|(?: ?[A-Z0-9]{4}){2} ?[0-9]{3})\b"
OTHER = rf"\b(?:{IBAN}|(?:Mr|Mrs|Ms|Dr|Prof)\.? [A-Z][a-z]++(?: [A-Z][a-z]++)?)"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# What the lists know: domains in use, networks that belong to no person, and
# first digits of payment cards.
KNOWN_DOMAINS = r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|ca|ch|at|nl|be|pl|se|au|jp|br|in)$"
SPECIAL_NETWORKS = r"^(?:0|10|127|192\.168|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|23[0-9]|2[45][0-9])\."
CARD_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
CUES = r"(?i)(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|account|iban|ssn|passport|name|address|login|user|from)\W{0,3}(?:\w+\W{1,3}){0,2}$"
COUNTER_CUES = r"(?i)(?:version|ver|v|release|build|isbn|issn|order|invoice|part|section|figure|no|id|sku)\W{0,3}$"

# Characters of text before a candidate that its votes may use.
BEFORE = 40
_OPEN, _CLOSE, _PLAIN = "\x01", "\x02", "\x03"


def _matches(text: Column, pattern: str) -> Column:
    """(start, stop, value, before, after) of each match, leftmost first and without overlap.

    Marks are put around the matches and the text is cut at them; positions
    are running sums of the parts' lengths.
    """
    plain = F.translate(text, _OPEN + _CLOSE, _PLAIN * 2)
    parts = F.split(F.regexp_replace(plain, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN)

    def add(found: Column, part: Column) -> Column:
        value = F.substring_index(part, _CLOSE, 1)
        rest = F.substring_index(part, _CLOSE, -1)
        span = F.struct(
            found["at"].alias("start"),
            (found["at"] + F.length(value)).alias("stop"),
            value.alias("value"),
            found["before"].alias("before"),
            F.substring(rest, 1, 1).alias("after"),
        )
        # Only the part before the first match has no closing mark.
        marked = F.contains(part, F.lit(_CLOSE))
        return F.struct(
            (found["at"] + F.length(part) - marked.cast("int")).alias("at"),
            F.right(F.translate(part, _CLOSE, ""), F.lit(BEFORE)).alias("before"),
            F.when(marked, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,stop:int,value:string,before:string,after:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("spans"))
    return F.aggregate(parts, begin, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _number_kind(value: Column) -> Column:
    size = F.length(_digits(value))
    return (
        F.when(size.between(12, 19) & F.call_function("luhn_check", _digits(value)), "card")
        .when(size.between(12, 19), "account")
        .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "national_id")
    )


@dataclass(frozen=True)
class Rule:
    """A pattern, a cheap test whether a text can match it at all, and the kind of a matched value."""

    pattern: str
    possible: Callable[[Column], Column]
    kind: Callable[[Column], Column]


RULES = (
    Rule(EMAIL, lambda text: F.contains(text, F.lit("@")), lambda v: F.lit("email")),
    Rule(IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda v: F.when(v.rlike(_VALID_IP), "ip")),
    Rule(NUMBER, lambda text: text.rlike(r"[0-9][ -]?[0-9][ -]?[0-9]"), _number_kind),
    Rule(PHONE, lambda text: F.contains(text, F.lit("+")), lambda v: F.when(F.length(_digits(v)).between(9, 15), "phone")),
    Rule(OTHER, lambda text: text.rlike(OTHER), lambda v: F.when(v.rlike("^[A-Z]{2}[0-9]"), "iban").otherwise("person")),
)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(kind: Column, span: Column) -> dict[str, Column]:
    """The labellers' votes on a span: 1 for personal, -1 against, 0 for no opinion."""
    value, before, after = span["value"], span["before"], span["after"]
    alone = ~F.right(before, F.lit(1)).rlike(r"[\w.]") & ~after.rlike(r"\w")
    digits = _digits(value)
    return {
        "format": _vote(alone & (kind != "account"), ~alone),
        "lists": F.when(kind == "email", _vote(value.rlike(KNOWN_DOMAINS), F.lit(False)))
        .when(kind == "ip", _vote(F.lit(False), value.rlike(SPECIAL_NETWORKS)))
        .when(kind.isin("card", "account"), _vote(digits.rlike(CARD_PREFIXES), ~digits.rlike(CARD_PREFIXES)))
        .otherwise(0),
        "context": _vote(before.rlike(CUES), before.rlike(COUNTER_CUES)),
    }


LABELLERS = ("format", "lists", "context")


def _candidates(text: Column, rule: Rule) -> Column:
    """A text's candidate spans (kind, start, stop, votes, long) under one rule."""
    spans = F.coalesce(F.when(rule.possible(text), _matches(text, rule.pattern)), F.array())
    named = F.transform(spans, lambda s: F.struct(rule.kind(s["value"]).alias("kind"), s.alias("span")))
    return F.transform(
        F.filter(named, lambda s: s["kind"].isNotNull()),
        lambda s: F.struct(
            s["kind"].alias("kind"),
            s["span"]["start"].alias("start"),
            s["span"]["stop"].alias("stop"),
            *(vote.alias(name) for name, vote in _votes(s["kind"], s["span"]).items()),
            (F.length(s["span"]["value"]) > 16).cast("int").alias("long"),
        ),
    )


def with_candidates(docs: DataFrame, column: str) -> DataFrame:
    """The documents with the candidate spans of all rules as ``column``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn(column, F.concat(*(_candidates(text, rule) for rule in RULES)))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of each feature value; a span is personal if they sum to 0 or more."""

    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Whether a candidate span is personal; exact kinds always are."""
        if not self.weights:
            return span["kind"].isin(*EXACT_KINDS)
        weights = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        total = reduce(
            lambda a, b: a + b,
            (F.coalesce(F.try_element_at(weights, F.concat(F.lit(f"{name}:"), span[name].cast("string"))), F.lit(0.0)) for name in FEATURES),
        )
        return span["kind"].isin(*EXACT_KINDS) | (total + F.lit(self.weights.get("bias", 0.0)) >= 0)


FEATURES = ("kind", *LABELLERS, "long")


def estimate(patterns: list[tuple[dict, int]], rounds: int = 50) -> list[float]:
    """Probability of each vote pattern (votes, count) being personal, by expectation-maximisation.

    Each labeller has a chance of each vote for personal spans and for others,
    starting from the belief that most labellers are right.
    """
    share = 0.5
    chance = {(name, personal, vote): 0.6 if vote == (1 if personal else -1) else 0.2
              for name in LABELLERS for personal in (True, False) for vote in (-1, 0, 1)}
    belief = [share] * len(patterns)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(patterns):
            odds = log(share / (1 - share)) + sum(
                log(chance[name, True, votes[name]] / chance[name, False, votes[name]]) for name in LABELLERS
            )
            belief[i] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        total = sum(count for _, count in patterns)
        share = (sum(b * n for b, (_, n) in zip(belief, patterns)) + 1) / (total + 2)
        for name, personal, vote in chance:
            own = [(b if personal else 1 - b, n, votes[name]) for b, (votes, n) in zip(belief, patterns)]
            # One vote of each kind is added, so that no chance becomes zero.
            chance[name, personal, vote] = (sum(b * n for b, n, v in own if v == vote) + 1) / (sum(b * n for b, n, _ in own) + 3)
    return belief


def train(patterns: list[tuple[dict, int]], beliefs: list[float], rounds: int = 300) -> SpanClassifier:
    """A logistic classifier over feature values, fitted to the estimated probabilities."""
    total = max(1, sum(count for _, count in patterns))
    rows = [(["bias", *(f"{name}:{values[name]}" for name in FEATURES)], count / total, b) for (values, count), b in zip(patterns, beliefs)]
    weights = {name: 0.0 for names, _, _ in rows for name in names}
    for _ in range(rounds):
        slopes = {name: -0.001 * weight for name, weight in weights.items()}
        for names, share, belief in rows:
            miss = belief - 1 / (1 + exp(-sum(weights[name] for name in names)))
            for name in names:
                slopes[name] += share * miss
        for name, slope in slopes.items():
            weights[name] += 0.7 * slope
    return SpanClassifier(weights)


def fit(docs: DataFrame) -> SpanClassifier:
    """Learn from the candidates of all documents; only counts of their feature values reach the driver."""
    # explode() would have the array worked out twice, to test its size first.
    spans = with_candidates(docs.select("text"), "spans").select(F.explode_outer("spans").alias("span")).where("span is not null")
    counts = spans.groupBy(*(F.col(f"span.{name}").alias(name) for name in FEATURES)).count().collect()
    patterns = [({name: row[name] for name in FEATURES}, row["count"]) for row in counts]
    patterns.sort(key=lambda p: tuple(str(p[0][name]) for name in FEATURES))
    return train(patterns, estimate(patterns))


def with_personal_data(docs: DataFrame, classifier: SpanClassifier, column: str = "personal_data") -> DataFrame:
    """The documents with spans (start, rank, stop, kind) of personal data as ``column``, in order.

    ``rank`` is the kind's place in :data:`KINDS`. A column of that name is replaced.
    """
    docs = docs.drop(column)
    candidates = unused(docs.columns, "candidates")
    ranks = F.array(*map(F.lit, KINDS))
    accepted = F.transform(
        F.filter(candidates, classifier.accepts),
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind")
        ),
    )
    return with_candidates(docs, candidates).withColumn(column, F.array_sort(accepted)).drop(candidates)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def add(done: Column, span: Column) -> Column:
        fresh = F.concat(
            done["text"],
            F.substring(text, done["at"] + 1, span["start"] - done["at"]),
            F.lit("<"), span["kind"], F.lit(">"),
        )
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, begin, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
