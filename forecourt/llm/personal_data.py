"""Finds personal data: by fixed rules, and by contexts learnt from what the rules find.

Fixed rules find e-mail addresses, IP addresses, payment card numbers and phone
numbers.  These are the seeds.  The words around them are lexical patterns, and
patterns and the values seen in them form a graph.  Each round, a pattern's score for
a kind compares its distinct values that are believed to be of that kind with those that
speak against it: values of other kinds, and values also seen in neutral patterns, which
hold many values and no seed.  Values of which nothing is known don't count.  Good
patterns pass belief on to values that no rule knows: other tokens with several digits or
an at sign, and runs of digit groups.  Values believed at the end are added at all their
places.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.shared import stored
from forecourt.llm.text_arrays import small_batches

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_VALUES = 5
LEAST_SCORE = 0.8
LEAST_DIGITS = 5
MOST_DIGITS = 15

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_GROUPS = re.compile(r"(?<!\S)\(?[0-9]++(?:[ ().-]{1,3}[0-9]++)++")
_AFTER = re.compile(r"[.,;:!?\"')\]>]{0,5}(?!\S)")
_EDGES = ".,;:!?\"'()[]<>"
_MENTION = "kind int, start int, stop int, value string, patterns array<string>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's number and end of what the fixed rules find, in order.

    Matches are leftmost and don't overlap others of their kind; those that fail their
    kind's check are dropped.  Every rule reads a text once, however long its tokens.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, domain.end()))
                done = domain.end()
        at = text.find("@", at + 1)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _NUMBER.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def patterns(text: str, start: int, stop: int) -> list[str]:
    """The lexical patterns around a span: two words before it, and one on each side.

    A text's edge counts as a word; words are lower-cased and read up to 40 characters away."""
    before = ["^", "^", *text[max(0, start - 80) : start].lower().split()][-2:]
    after = [*text[stop : stop + 40].lower().split(), "$"][0]
    return [f"{before[0]} {before[1]} _", f"{before[1]} _ {after}"]


def possible(text: str) -> list[tuple[int, int]]:
    """Start and end of what may be an identifier, in order: single tokens, and runs of digit
    groups such as spaced phone numbers, whose tokens may also stand for themselves."""
    found = []
    for match in _TOKEN.finditer(text):
        token = match[0].strip(_EDGES)
        if token and ("@" in token or sum(map(str.isdigit, token)) >= LEAST_DIGITS):
            start = match.start() + match[0].index(token)
            found.append((start, start + len(token)))
    for match in _GROUPS.finditer(text):
        if " " in match[0] and LEAST_DIGITS <= sum(map(str.isdigit, match[0])) <= MOST_DIGITS and _AFTER.match(text, match.end()):
            found.append(match.span())
    return sorted(found)


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Known and possible identifiers with their contexts; a possible one has no kind."""
    found = [{"kind": k, "start": a, "stop": b, "value": text[a:b].lower(), "patterns": patterns(text, a, b)} for a, k, b in base]
    at = 0
    for start, stop in possible(text):
        while at < len(base) and base[at][2] <= start:
            at += 1
        if not any(a < stop and start < b for a, _, b in base[at : at + 8]):
            found.append({"kind": None, "start": start, "stop": stop, "value": text[start:stop].lower(), "patterns": patterns(text, start, stop)})
    return found


def _find(batches):
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
    for batch in batches:
        found = [mentions(text, base_spans(text)) for text in (value.as_py() or "" for value in batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "mentions"])


def believed_values(found: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of the unknown values that good patterns vouch for.

    ``found`` has one row per mention, as ``mentions`` gives them.
    """
    edges = stored(found.select("value", "kind", F.explode("patterns").alias("pattern")).distinct(), "pattern_graph")
    seeds = edges.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("belief"))
    open_edges = edges.where("kind is null").select("pattern", "value")
    neutral = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"), F.count("kind").alias("known")).where((F.col("values") >= LEAST_VALUES) & (F.col("known") == 0))
    elsewhere = open_edges.join(neutral, "pattern", "left_semi").select("value").distinct()
    against = stored(open_edges.join(elsewhere, "value", "left_semi").groupBy("pattern").agg(F.count("*").alias("against")), "against")
    believed = None
    for _ in range(ROUNDS):
        held = seeds if believed is None else seeds.union(open_edges.join(believed, "value").select("pattern", "value", "kind", "belief"))
        sums = held.groupBy("pattern", "kind").agg(F.sum("belief").alias("belief"))
        every = sums.groupBy("pattern").agg(F.sum("belief").alias("every"))
        score = F.col("belief") / (F.col("every") + F.coalesce("against", F.lit(0)) + 0.5)
        good = (
            sums.where(F.col("belief") >= LEAST_VALUES).join(every, "pattern").join(against, "pattern", "left")
            .select("pattern", "kind", score.alias("score")).where(F.col("score") >= LEAST_SCORE)
        )
        believed = stored(
            open_edges.join(good, "pattern").groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("belief")), "believed"
        )
        if believed.isEmpty():
            break
    return believed.groupBy("value").agg(F.max_by("kind", F.struct("belief", -F.col("kind"))).alias("kind"))


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``spans`` for each document: what the fixed rules find, and
    that with what the learnt patterns add.

    Both are arrays of ``start``, ``kind`` (a number in ``KINDS``) and ``stop``, sorted;
    places count characters, and the end is exclusive.  Null is the empty text.
    ``key`` holds distinct whole numbers; other columns are ignored.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t"))
    found = stored(texts.mapInArrow(_find, f"id long, mentions array<struct<{_MENTION.replace(' ', ':').replace(',:', ',')}>>"), "mentions")
    each = found.select("id", F.inline("mentions"))
    new = (
        each.where("kind is null").select("id", "start", "stop", "value").join(believed_values(each), "value")
        .groupBy("id").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("added"))
    )
    known = F.transform(F.filter("mentions", lambda m: m.kind.isNotNull()), lambda m: F.struct(m.start.alias("start"), m.kind.alias("kind"), m.stop.alias("stop")))
    both = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return found.select("id", known.alias("base")).join(new, "id", "left").select(F.col("id").alias(key), "base", both.alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")


def _replaced(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{KINDS[span['kind']].upper()}>"]
        at = max(at, span["stop"])
    return "".join([*parts, text[at:]])


def masked(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    All rows and columns stay; a null text stays null.
    """
    place, names = documents.columns.index(text), documents.columns

    def run(batches):
        for batch in small_batches(batches, place):
            *columns, spans = batch.columns
            columns[place] = pa.array(
                [_replaced(t.as_py(), s.as_py()) if s.is_valid else t.as_py() for t, s in zip(columns[place], spans, strict=True)], columns[place].type
            )
            yield pa.RecordBatch.from_arrays(columns, names=names)

    own = "_" * (1 + max(map(len, names)))  # longer than every name in the table, so it can't clash
    spans = personal_data(documents, key, text).where(F.size("spans") > 0).select(F.col(key).cast("long").alias(own), F.col("spans").alias(own + "spans"))
    return documents.join(spans, F.col(key).cast("long") == F.col(own), "left").drop(own).mapInArrow(run, documents.schema)
