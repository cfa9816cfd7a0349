"""Personal data, and the terms that give it away.

Addresses, card numbers and the like are found by their form.  Each distinct
one is a protected entity.  How much a term reveals of an entity is measured
over the whole corpus: the pointwise mutual information between "the document
holds the term near the entity" and "the document holds the entity", as a share
of the entity's own information content.  A share of 1 means that the term
never occurs without the entity, so that it tells as much as the entity
itself.  Terms above one threshold are removed, and those above a lower one
generalised to their first character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from qualis.llm.common import widened
from qualis.session import materialize

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
# Each pattern starts where a match must start, so that long runs are read once.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
NUMBERS = re.compile(r"[0-9][0-9.]{6,}+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"\w+")
NOT_DIGIT = re.compile(r"[^0-9]")
KEPT_COUNTS = 500_000
BROADCAST_TERMS = 1_000_000


def emails(text: str) -> Iterator[Span]:
    end = 0
    for domain in EMAIL_DOMAIN.finditer(text) if "@" in text else ():
        at = domain.start()
        if at > end and text[at - 1] in EMAIL_NAME:
            start = end + len(text[end:at].rstrip(EMAIL_NAME))
            end = domain.end()
            yield "email", start, end


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[Span]:
    """Kind, start and end of every email, IP address, card and phone number, in order.

    Spans of different kinds may overlap.
    """
    found = list(emails(text))
    for m in (m for near in NUMBERS.finditer(text) if near[0].count(".") > 2 for m in IP.finditer(text, *near.span())):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def entity(text: str, span: Span) -> int:
    """A hash standing for the value of a span, the same however it is spaced."""
    kind, start, end = span
    value = text[start:end].lower() if kind in ("email", "ip") else NOT_DIGIT.sub("", text[start:end])
    return xxh64_intdigest(f"{kind}:{value}".encode()) - 2**63


def terms_of(text: str) -> set[str]:
    """The distinct terms of a text in lower case."""
    return {t.lower() for t in set(TERM.findall(text))}


def free_terms(text: str, spans: list[Span]) -> list[re.Match]:
    """The terms of a text that touch no span."""
    free, at, reach = [], 0, 0
    for term in TERM.finditer(text):
        while at < len(spans) and spans[at][1] < term.end():
            reach = max(reach, spans[at][2])
            at += 1
        if term.start() >= reach:
            free.append(term)
    return free


@dataclass(frozen=True)
class Disclosure:
    """When a term gives an entity away.

    A term is near an entity up to ``near`` terms before or after it.  Only
    terms near the same entity in ``documents`` documents or more, with
    different words around, are judged.
    """

    near: int = 5
    documents: int = 3
    remove: float = 0.95
    generalise: float = 0.85


def near_entities(text: str, near: int) -> dict[tuple[str | None, int], tuple[int, int]]:
    """The terms near each entity of a text, and each entity alone, with the least and largest hash of the words around."""
    spans = personal_data(text)
    terms = free_terms(text, spans) if spans else []
    starts, found = [t.start() for t in terms], {}
    for span in spans:
        who, at = entity(text, span), bisect_left(starts, span[1])
        around = [t[0].lower() for t in terms[max(at - near, 0):at + near]]
        words = xxh64_intdigest(" ".join(around).encode()) - 2**63
        for key in [(None, who), *((t, who) for t in around)]:
            least, most = found.get(key, (words, words))
            found[key] = min(least, words), max(most, words)
    return found


def count_terms(docs: DataFrame, near: int) -> DataFrame:
    """``term, entity, n, least, most``: documents with the term, the entity (no term), or both near each other.

    ``least`` and ``most`` are the smallest and largest hash of the words around
    the two, equal where they stand only in copies of one passage.  Counts are
    summed in each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone: Counter[str] = Counter()
        beside: dict[tuple[str | None, int], tuple[int, int, int]] = {}

        def flushed() -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(alone.keys(), pa.string()), "entity": pa.nulls(len(alone), pa.int64()),
                "n": pa.array(alone.values(), pa.int64()), **dict.fromkeys(("least", "most"), pa.repeat(0, len(alone)))})
            if beside:
                columns = [*zip(*beside, strict=True), *zip(*beside.values(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array(columns[0], pa.string()),
                    **{c: pa.array(v, pa.int64()) for c, v in zip(("entity", "n", "least", "most"), columns[1:], strict=True)}})
            alone.clear()
            beside.clear()

        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                alone.update(terms_of(text))
                for key, (least, most) in near_entities(text, near).items():
                    n, low, high = beside.get(key, (0, least, most))
                    beside[key] = n + 1, min(low, least), max(high, most)
                if len(alone) + len(beside) > KEPT_COUNTS:
                    yield from flushed()
        yield from flushed()

    return (docs.select("text").mapInArrow(count, "term string, entity bigint, n bigint, least bigint, most bigint")
            .groupBy("term", "entity").agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")))


def revealing_terms(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``term, disclosure``: the terms that reveal a protected entity of ``docs``, and how much of it.

    ``docs`` has ``text``, null counting as empty; an empty table has none.
    """
    counts = materialize(count_terms(docs, rule.near).where(F.col("n") >= rule.documents))
    everywhere = counts.where("entity IS NULL").select("term", F.col("n").alias("n_term"))
    entities = counts.where("term IS NULL").select("entity", F.col("n").alias("n_entity"))
    both = counts.where("term IS NOT NULL AND entity IS NOT NULL AND least < most")
    given = F.log(F.col("n") / F.col("n_term"))  # of the documents with the term, those with the entity near it
    content = F.log(F.lit(docs.count()) / F.col("n_entity"))
    return (both.join(everywhere, "term").join(entities, "entity")
            .select("term", F.when(content > 0, 1 + given / content).alias("disclosure"))
            .where(F.col("disclosure") >= rule.generalise)
            .groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def _find(docs: DataFrame, known: Callable[[pa.RecordBatch, int], dict[str, float]], rule: Disclosure, redact: bool) -> DataFrame:
    """Add ``spans``, and replace ``text`` if asked to; ``known`` gives the revealing terms of a row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for row, text in enumerate(batch["text"]):
                text, terms = text.as_py(), known(batch, row)
                spans = personal_data(text or "")
                if terms and not terms.keys().isdisjoint(terms_of(text or "")):
                    for term in free_terms(text, spans):
                        share = terms.get(term[0].lower())
                        if share is not None:
                            spans = [*spans, ("removed" if share >= rule.remove else "generalised", *term.span())]
                    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                found.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
                texts.append(redacted(text, spans) if redact and spans else text)
            columns = {**dict(zip(batch.schema.names, batch.columns, strict=True)), "spans": pa.array(found, SPANS)}
            if redact:
                columns["text"] = pa.array(texts, batch["text"].type)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(find, widened(docs, "spans array<struct<kind:string,start:bigint,end:bigint>>"))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with personal data replaced by its kind, revealing terms removed, and generalised ones cut to a letter."""
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += text[end:start], {"removed": "", "generalised": text[start] + "*"}.get(kind, f"[{kind}]")
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def sanitise(docs: DataFrame, rule: Disclosure = Disclosure(), redact: bool = True) -> DataFrame:
    """Find the personal data of every text and the terms that give it away, and take both out.

    ``docs`` has ``text``; other columns are kept, and an earlier ``spans``
    replaced.  Adds ``spans``, a list of ``kind, start, end`` in characters in
    order of ``start``: ``email``, ``ip``, ``card``, ``phone``, and ``removed``
    or ``generalised`` for terms.  Unless ``redact`` is false, ``text`` is
    rewritten (see :func:`redacted`).

    Null and empty texts have no spans, repeated rows are treated alike, and an
    empty table stays empty.  Up to ``BROADCAST_TERMS`` revealing terms are
    sent to every task; more of them are joined with the words of each
    distinct text.
    """
    kept = docs.drop("spans")
    terms = materialize(revealing_terms(kept, rule))
    if terms.count() <= BROADCAST_TERMS:
        shares = docs.sparkSession.sparkContext.broadcast({r["term"]: r["disclosure"] for r in terms.collect()})
        return _find(kept, lambda batch, row: shares.value, rule, redact)
    columns = kept.columns
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    held = (kept.select(digest.alias("digest"), "text").mapInArrow(_distinct_terms, "digest string, term string")
            .distinct().join(terms, "term")
            .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms")))
    packed = (kept.select(F.struct(*columns).alias("row"), "text", digest.alias("digest"))
              .join(held, "digest", "left").select("row", "text", "terms"))
    return (_find(packed, lambda batch, row: dict(batch["terms"][row].as_py() or ()), rule, redact)
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns], "spans"))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, text in zip(batch["digest"], batch["text"], strict=True):
            terms = list(terms_of(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.repeat(digest, len(terms)), pa.array(terms, pa.string())], names=["digest", "term"])


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
