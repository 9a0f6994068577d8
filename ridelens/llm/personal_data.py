"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Everything here is DataFrame expressions on one row at a time; no text is shuffled
and no Python runs on the executors.

Each kind has a pattern and a check. Its matches, taken from the left without
overlap, count if they pass the check (``base`` spans). A wider generator also
proposes phone numbers that lack the international form. Boosted trees score
these by their format and context. The trees learn from the text itself: phone
numbers in the international form are the positive cases, other numbers the
negative ones, both described without the features that define them. The
threshold is the lowest at which nearly all of the chosen cases are positive.
If the texts have no positive cases, no span is added.

Offsets are in code points, the end exclusive. Null texts are read as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.storage import materialize

#: In the order in which spans with equal starts are listed. Possessive repeats keep long runs from being tried again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A phone number in groups of 3, 3 and 4 digits, with or without a country code.
LOCAL_PHONE = r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|(?<![0-9A-Za-z.-])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
BLOCK = 256
TREES, RATE, LEAST_PRECISION = 20, 0.5, 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        d = digits.substr(n - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def passes(kind: str, match: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(match))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def running_totals(sizes: Column) -> Column:
    """Sums of an array's first elements, in blocks so that long arrays aren't copied for each element."""

    def extend(done: Column, size: Column) -> Column:
        return F.concat(done, F.array(F.coalesce(F.element_at(F.when(F.size(done) > 0, done), -1), F.lit(0).cast("long")) + size))

    def add_block(done: Column, block: Column) -> Column:
        before = F.coalesce(F.element_at(F.when(F.size(done) > 0, done), -1), F.lit(0).cast("long"))
        within = F.aggregate(block, F.array().cast("array<long>"), extend)
        return F.concat(done, F.transform(within, lambda x: x + before))

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(sizes, i, BLOCK))
    return F.aggregate(blocks, F.array().cast("array<long>"), add_block)


def with_matches(docs: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add each pattern's matches (``_m_<name>``) and the text between them (``_g_<name>``)."""
    none = F.array().cast("array<string>")
    docs = docs.withColumn("_digit", F.col(text).rlike("[0-9]"))
    possible = {name: F.contains(F.col(text), F.lit("@")) if name == "email" else F.col("_digit") for name in patterns}
    found = {f"_m_{n}": F.when(possible[n], F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0))).otherwise(none) for n, p in patterns.items()}
    docs = docs.withColumns(found).drop("_digit")
    gaps = {f"_g_{n}": F.when(F.size(f"_m_{n}") > 0, F.split(F.col(text), p, -1)).otherwise(none) for n, p in patterns.items()}
    return docs.withColumns(gaps)


def located(name: str) -> Column:
    """The matches of a pattern as (start, stop, match)."""
    match, gap = F.col(f"_m_{name}"), F.col(f"_g_{name}")
    stops = running_totals(F.zip_with(match, F.slice(gap, 1, F.size(match)), lambda m, g: (F.length(m) + F.length(g)).cast("long")))
    return F.zip_with(match, stops, lambda m, s: F.struct((s - F.length(m)).alias("start"), s.alias("stop"), m.alias("match")))


#: Features of a candidate's format and context, each true or false.
FEATURES: list[Callable[[Column, Column], Column]] = [
    lambda m, before: F.length(_digits(m)) >= 10,
    lambda m, before: F.length(_digits(m)) >= 13,
    lambda m, before: m.rlike(r"[0-9]{3}[ .-][0-9]{4}$"),
    lambda m, before: m.rlike(r"\([0-9]{3}\)"),
    lambda m, before: m.rlike(r"[ .-]"),
    lambda m, before: before.rlike(r"(?i)(?:phone|tel|call|mobile|fax|cell|contact)[^0-9]{0,12}$"),
    lambda m, before: before.rlike(r"(?i)(?:order|invoice|id|no|ref|isbn|item)[^0-9A-Za-z]{0,3}$"),
    lambda m, before: before.rlike(r"[0-9A-Za-z.,-]$"),
]


def feature_bits(match: Column, before: Column) -> Column:
    """All features of a candidate as the bits of one number."""
    near = F.right(before, F.lit(24))
    out = F.lit(0)
    for i, feature in enumerate(FEATURES):
        out = out + F.when(feature(match, near), 1 << i).otherwise(0)
    return out


@dataclass(frozen=True)
class PhoneModel:
    """The boosted score of every combination of features, and the least score of a phone number."""

    scores: tuple[float, ...]
    threshold: float

    def accepts(self, bits: Column) -> Column:
        """Whether a candidate with these feature bits is a phone number."""
        chosen = [b for b, s in enumerate(self.scores) if s >= self.threshold]
        return bits.isin(chosen) if chosen else F.lit(False)


def boost(bits: np.ndarray, positive: np.ndarray, counts: np.ndarray) -> PhoneModel:
    """Fit two-level trees to counted cases by gradient boosting."""
    width = len(FEATURES)
    every = np.arange(1 << width)
    on = lambda b: (b[:, None] >> np.arange(width)) & 1
    cases, grid = on(bits), on(every)
    score, out = np.zeros(len(bits)), np.zeros(len(every))
    if not (counts[positive == 1].sum() and counts[positive == 0].sum()):
        return PhoneModel(tuple(out), np.inf)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = counts * (positive - chance), counts * chance * (1 - chance) + 1e-9
        best = None
        for i in range(width):
            for j in range(width):
                leaf = cases[:, i] * 2 + cases[:, j]
                g, h = np.bincount(leaf, slope, 4), np.bincount(leaf, curve, 4) + 1.0
                if best is None or (g**2 / h).sum() > best[0]:
                    best = (g**2 / h).sum(), i, j, g / h
        _, i, j, value = best
        score += RATE * value[cases[:, i] * 2 + cases[:, j]]
        out += RATE * value[grid[:, i] * 2 + grid[:, j]]
    order = np.argsort(-score, kind="stable")
    right, total = np.cumsum((counts * positive)[order]), np.cumsum(counts[order])
    last = np.append(score[order][1:] != score[order][:-1], True)
    good = np.flatnonzero(last & (right >= LEAST_PRECISION * total))
    return PhoneModel(tuple(out.tolist()), float(score[order][good[-1]]) if len(good) else np.inf)


def with_cases(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_cases``: for every local phone number and other number (feature bits, label, start, stop).

    Other numbers are looked for in what the phone numbers leave of the text, so
    that no part of a phone number is a negative case. Their places are those there.

    The label is 1 for a phone number in the international form, 0 for another
    number, null for a phone number without a country code, and -1 for a plain
    number that looks like one.
    """

    def case(name: str, label: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.arrays_zip(located(name).alias("at"), F.slice(F.col(f"_g_{name}"), 1, F.size(f"_m_{name}")).alias("before")),
            lambda x: F.struct(
                feature_bits(F.regexp_replace(x["at"]["match"], r"^\+[0-9]{1,3} ?", ""), x["before"]).alias("bits"),
                label(x["at"]["match"]).cast("int").alias("phone"), x["at"]["start"].alias("start"), x["at"]["stop"].alias("stop"),
            ),
        )

    rest = F.regexp_replace(F.regexp_replace(F.col(text), PATTERNS["phone"], "  "), LOCAL_PHONE, "  ")
    docs = with_matches(docs.withColumn("_rest", rest), "_rest", {"other": PATTERNS["card"]})
    local = case("local", lambda m: F.when(m.startswith("+"), passes("phone", m)))
    return docs.withColumn("_cases", F.concat(local, case("other", lambda m: F.when(m.rlike(r"^[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}$"), -1).otherwise(0))))


def learn_phone_model(cases: DataFrame) -> PhoneModel:
    """Fit the trees on counts of equal cases over all texts; ``cases`` has an array column ``_cases``.

    What reaches the driver is one row per combination of features and label,
    however many texts there are.
    """
    counted = cases.select(F.explode("_cases").alias("c")).where("c.phone >= 0").groupBy("c.bits", "c.phone").count().collect()
    bits, phone, counts = (np.array([r[i] for r in counted], np.int64) for i in range(3))
    return boost(bits, phone, counts.astype(float))


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, added): arrays of (start, place of the kind in PATTERNS, stop), sorted, for every document."""
    docs = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    docs = with_cases(with_matches(docs, "_text", PATTERNS | {"local": LOCAL_PHONE}), "_text")

    def spans(place: int, kind: str) -> Column:
        return F.transform(
            F.filter(located(kind), lambda x: passes(kind, x["match"])),
            lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("kind"), x["stop"].alias("stop")),
        )

    base = F.array_sort(F.concat(*(spans(i, k) for i, k in enumerate(PATTERNS))))
    unknown = F.filter("_cases", lambda c: c["phone"].isNull())
    known = F.filter("_cases", lambda c: c["phone"] >= 0)
    table = materialize(docs.select(doc_id, base.alias("base"), known.alias("_cases"), unknown.alias("_open")), "spans")
    model = learn_phone_model(table)
    added = F.filter("_open", lambda c: model.accepts(c["bits"]))
    place = list(PATTERNS).index("phone")
    added = F.transform(added, lambda c: F.struct(c["start"].alias("start"), F.lit(place).alias("kind"), c["stop"].alias("stop")))
    return table.select(doc_id, "base", F.array_sort(F.array_except(added, "base")).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind in brackets."""
    rows = docs.select(F.struct("*").alias("row"))  # so no column's name can clash
    rows = rows.select("row", F.col("row").getField(text).alias("_text"))
    cases = with_cases(with_matches(rows.select(F.coalesce("_text", F.lit("")).alias("_text")), "_text", {"local": LOCAL_PHONE}), "_text")
    # Stored whole: a filter on the cases would repeat the pattern searches.
    model = learn_phone_model(materialize(cases.select("_cases"), "phone-cases"))

    def replaced(name: str, accept: Callable[[Column, Column], Column]) -> Column:
        match, gap = F.col(f"_m_{name}"), F.col(f"_g_{name}")
        mark = "[PHONE]" if name == "local" else f"[{name.upper()}]"
        pieces = F.zip_with(match, F.slice(gap, 1, F.size(match)), lambda m, g: F.concat(g, F.when(accept(m, g), mark).otherwise(m)))
        return F.when(F.size(match) > 0, F.concat(F.array_join(pieces, ""), F.element_at(gap, -1))).otherwise(F.col("_text"))

    checks = {k: (lambda m, g, k=k: passes(k, m)) for k in ("phone", "card", "ip", "email")}
    checks["local"] = lambda m, g: model.accepts(feature_bits(m, g))
    for name, accept in checks.items():
        rows = with_matches(rows, "_text", {name: PATTERNS.get(name, LOCAL_PHONE)})
        rows = rows.withColumn("_text", replaced(name, accept)).select("row", "_text")
    return rows.select(*((F.col("_text") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
