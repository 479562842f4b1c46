"""Replace personal data by surrogates of the same kind and form.

Emails, phone, card and account numbers, addresses, secrets and titled names are found
in the text and replaced by made-up ones: digits stay digits, letters stay letters of
their script and case, a name keeps the gender of its form of address.  A keyed hash
picks the surrogate, so one value has the same surrogate everywhere, however it is
written, and nobody without the key can tell which value it stands for.

All distinct values are checked against each other: two values never share a surrogate,
and no surrogate is a value that occurs in the corpus.  Those that clash are drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import staged

# Forms of address before a name, by the gender they tell.
TITLES = {
    "m": ["Mr", "Herr", "Herrn", "Señor", "Monsieur", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа"],
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)

# What may hold personal data at all; texts without it are passed on as they are read.
# It must accept all that ENTITIES finds.  Most characters fail its first test, which keeps it fast.
SUSPECT = (rf"""(?=[\p{{Nd}}@=:{"".join(sorted({t[0] for t in _TITLE.split("|")}))}])(?:\p{{Nd}}[ .-]?\p{{Nd}}|@"""
           rf"""|[=:][\s\p{{Z}}\x1c-\x1f\x85"']*[A-Za-z0-9_/+-]{{12}}|(?:{_TITLE})[. ])""")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
_LOCAL_PHONE = r"(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])"
_CARDS = r"(?:(?:(?:\d{4}[ -]?){4})+(?!\d|[ -]?\d{4})|\d{4}[ -]?\d{6}[ -]?\d{5}(?!\d))"
_IBAN = r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4})"
# Spaced numbers have no fixed length, so they end first of all where another number begins.
_NEXT = rf"(?=[ ]+(?:{_IP}|{_SSN}|{_LOCAL_PHONE}|{_CARDS}|{_IBAN}{{3}}))"
_ABROAD = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4})"
_CAPITAL = r"[^\W\d_a-zа-яß-ÿ]"
# A capitalized word that is no name, as another entity begins with it.
_NAME = (rf"(?!(?:{_TITLE})\.?[ ]{_CAPITAL}|(?i:token|secret|password|api[ _-]?key)[\"']?\s*[=:]|[\w.+-]+@|[A-Z]{{2}}\d{{2}})"
         rf"{_CAPITAL}[^\W\d_]+")

ENTITIES = re.compile(rf"""
    (?P<email>[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)+)
  | (?:(?i:token|secret|password|api[ _-]?key)["']?\s*[=:]\s*["']?)(?P<secret>[A-Za-z0-9_/+-]{{12,}})
  | (?P<ip>{_IP})
  | (?P<iban>{_IBAN}{{3,7}}?(?:[ ]?[A-Z0-9]{{1,3}})?{_NEXT} | {_IBAN}{{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
  | (?P<phone>(?<![\w+])(?:\+1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\d)
          | {_ABROAD}{{2,4}}?{_NEXT} | {_ABROAD}{{2,4}}(?!\d))
      | (?<![\w(])\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}(?!\d) | {_LOCAL_PHONE})
  | (?P<ssn>{_SSN})
  | (?P<card>(?<![\w.])(?:(?:\d[ -]?){{12,18}}?\d{_NEXT} | (?:\d[ -]?){{12,18}}\d(?![\w])))
  | \b(?P<title>{_TITLE})\.?[ ](?P<name>{_NAME}(?:[ -]{_NAME})?)
""", re.VERBOSE)

KINDS = ["email", "secret", "ip", "iban", "phone", "ssn", "card", "name"]
NUMBERS = {"phone", "ssn", "card"}

SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se so ta te to va ve".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се со та те то ва ве".split(),
}
# Last letters of given names, by script and gender.
ENDINGS = {("latin", "m"): "n", ("latin", "f"): "na", ("cyrillic", "m"): "н", ("cyrillic", "f"): "на"}


def found_in(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind, canonical value, start and end of every entity, from left to right."""
    for match in ENTITIES.finditer(text):
        kind = next(kind for kind in KINDS if match[kind])
        yield kind, canonical(kind, match[kind], match["title"]), *match.span(kind)


def canonical(kind: str, value: str, title: str | None = None) -> str:
    """The value without the ways of writing it: spacing and separators, or upper and lower case."""
    if kind in NUMBERS:
        return re.sub(r"\D", "", value)
    if kind == "iban":
        return value.replace(" ", "")
    if kind == "name":
        gender = next(g for g, titles in TITLES.items() if title in titles)
        return f"{gender}:{value.lower()}"
    return value.lower()


def stream(key: bytes, kind: str, value: str, attempt: int) -> Callable[[int], int]:
    """A function that draws keyed numbers below a limit."""
    state = {"n": int.from_bytes(hmac.new(key, f"{kind}|{value}|{attempt}".encode(), hashlib.sha512).digest()), "i": 0}

    def draw(below: int) -> int:
        if state["n"] < 1 << 64:
            state["i"] += 1
            more = hmac.new(key, f"{kind}|{value}|{attempt}|{state['i']}".encode(), hashlib.sha512).digest()
            state["n"] = int.from_bytes(more)
        state["n"], drawn = divmod(state["n"], below)
        return drawn

    return draw


def scramble(text: str, draw: Callable[[int], int], hexadecimal: bool = False) -> str:
    """Another character of the same class for each letter and digit."""
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"

    def other(char: str) -> str:
        if char.isdigit():
            return str(draw(10))
        if not char.isalpha():
            return char
        if "а" <= char.lower() <= "я":
            new = chr(ord("а") + draw(32))
        else:
            new = letters[draw(len(letters))]
        return new.upper() if char.isupper() else new

    return "".join(map(other, text))


def luhn(digits: str) -> int:
    """Zero for a card number with a valid check digit."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical surrogate of a canonical value; later attempts draw anew."""
    draw = stream(key, kind, value, attempt)
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "phone":
        return value[:1] + scramble(value[1:], draw)
    if kind == "card":
        new = scramble(value, draw)
        return new if luhn(value) else new[:-1] + str((int(new[-1]) - luhn(new)) % 10)
    if kind == "iban":
        return value[:2] + scramble(value[2:], draw)
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{scramble(local, draw)}{attempt // 4 or ''}@{scramble(host, draw)}.{top}"
    if kind == "name":
        gender, _, name = value.partition(":")
        script = "cyrillic" if re.search("[а-я]", name) else "latin"
        parts = re.split("([ -])", name)
        syllables = SYLLABLES[script]
        new = ["".join(syllables[draw(len(syllables))] for _ in range(3 + attempt // 4)) if i % 2 == 0 else part
               for i, part in enumerate(parts)]
        if len(parts) > 1:
            new[0] += ENDINGS[script, gender]
        return f"{gender}:{''.join(new)}"
    return scramble(value, draw, hexadecimal=re.fullmatch("[0-9a-f]+", value) is not None)


def written_like(kind: str, original: str, new: str) -> str:
    """The canonical surrogate in the spacing and case of the original."""
    if kind in NUMBERS or kind == "iban":
        characters = iter(new)
        keep = (lambda c: not c.isdigit()) if kind in NUMBERS else str.isspace
        return "".join(c if keep(c) else next(characters) for c in original)
    if kind == "name":
        new = new[2:]
        return new.upper() if original.isupper() else new.title()
    return new.upper() if original.isupper() else new


def draw_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``new`` for distinct values, all different and none an existing value.

    Of values that drew the same surrogate the smallest keeps it.  The others, few as
    the forms leave far more surrogates than there are values, draw again.
    """

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kind, value, attempt, strict=True)], dtype=object)

    assigned = staged(values.withColumn("attempt", F.lit(0)).withColumn("new", drawn("kind", "value", "attempt")),
                      "surrogates")
    while True:
        holders = assigned.groupBy("kind", "new").agg(F.min("value").alias("holder"), F.count("*").alias("n"))
        taken = assigned.select("kind", F.col("value").alias("new")).withColumn("real", F.lit(True))
        clashes = staged(holders.join(taken, ["kind", "new"], "left").where("n > 1 or real")
                         .select("kind", "new", F.when(F.col("real").isNull(), F.col("holder")).alias("holder")),
                         "surrogate-clashes")
        if clashes.isEmpty():
            return assigned.select("kind", "value", "new")
        again = F.col("clash") & ~F.col("value").eqNullSafe(F.col("holder"))
        marked = (assigned.join(clashes.withColumn("clash", F.lit(True)), ["kind", "new"], "left")
                  .withColumn("again", F.coalesce(again, F.lit(False))).withColumn("attempt", F.when(
                      F.col("again"), F.col("attempt") + 1).otherwise(F.col("attempt"))))
        assigned = staged(marked.select("kind", "value", "attempt", F.when(
            F.col("again"), drawn("kind", "value", "attempt")).otherwise(F.col("new")).alias("new")), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and the column ``n_replaced`` added.

    Other columns stay as they are, but for ``n_chars``, which follows the new text.
    Null texts stay null.  Rows that repeat an id are each replaced in full.
    """
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(doc_id, kind, value) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)
                    for kind, value, _, _ in found_in(text)}
            yield pd.DataFrame(list(rows), columns=["doc_id", "kind", "value"]).astype({"doc_id": "Int64"})

    found = staged(docs.where(suspect).select("doc_id", "text")
                   .mapInPandas(find, "doc_id long, kind string, value string"), "personal-data")
    new = draw_surrogates(found.select("kind", "value").distinct(), key)
    per_document = (found.join(new, ["kind", "value"]).groupBy(F.col("doc_id").alias("__id"))
                    .agg(F.collect_set(F.struct("kind", "value", "new")).alias("__new")))

    @F.pandas_udf("text string, n int")
    def rewritten(text: pd.Series, news: pd.Series) -> pd.DataFrame:
        rows = []
        for original, new in zip(text, news, strict=True):
            known = {(x["kind"], x["value"]): x["new"] for x in new} if new is not None else {}
            parts, end, n = [], 0, 0
            for kind, value, start, stop in found_in(original) if known else ():
                parts += [original[end:start], written_like(kind, original[start:stop], known[kind, value])]
                end, n = stop, n + 1
            rows.append(("".join(parts) + original[end:], n))
        return pd.DataFrame(rows, columns=["text", "n"])

    changed = (docs.where(suspect).join(per_document, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
               .withColumn("__done", rewritten("text", "__new")))
    columns = {"text": F.col("__done.text"), "n_chars": F.length("__done.text").cast("long")}
    changed = changed.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns],
                             F.col("__done.n").alias("n_replaced"))
    return docs.where(~suspect).withColumn("n_replaced", F.lit(0)).unionByName(changed)
