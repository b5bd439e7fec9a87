"""Personal data replaced by pseudonyms of the same format: a keyed Feistel permutation of all values of that format."""

from __future__ import annotations

import datetime
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import table

KEY_SETTING = "spark.basketlens.pseudonym.key"
ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # until 2099-12-31
#: Kinds of personal data, in the order in which they are looked for.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{16,}(?![0-9A-Za-z])",
    # not the number of a version
    "ip": r"(?<![\d.vV])(?<![vV][ .])(?<!ersion )(?<!elease )(?<!uild )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\d/-]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d.+-])(?:3\d{3}[ -]\d{6}[ -]\d{4,5}|[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\d-])",
    # with a country code; in the North American grouping; or any groups of digits after a word for telephone
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}|\+\d{1,3}(?:[ .-]\d{2,4}){2,4}|\+\d{8,15}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
             r"|(?i:tel|telephone|phone|fax|mobile|cell|call)[.:]{0,2} ?\(?\d{2,5}\)?(?:[ ./-]\d{2,5}){1,4})(?![\w-]|\.\d)",
}


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and how many there are.

    The key comes from the setting spark.basketlens.pseudonym.key; without it, a new one is drawn, and pseudonyms are the
    same within this run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymised(table(spark, data_dir, "documents"), key.encode()).select("doc_id", "text", "n_replaced")


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with changed ``text`` and ``n_replaced``; equal values get equal pseudonyms in all documents.

    Null stays null, repeated rows get equal texts, and where two kinds of data overlap, the one that begins first counts.
    """
    @F.pandas_udf("text string, n_replaced long")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replaced(t, key) if t else (t, 0) for t in texts], columns=["text", "n_replaced"])

    # A column of the pair's name would clash only if the table had it too.
    columns = [c for c in docs.columns if c not in ("text", "n_replaced")]
    new = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), replace("text").alias("new"))
    return new.select(*[F.col("row").getField(c).alias(c) for c in columns], "new.text", "new.n_replaced")


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and their number."""
    n, at, parts = 0, 0, []
    match = ANY.search(text) if "@" in text or DIGITS.search(text) else None
    while match:
        end = match.end()
        new = KINDS[match.lastgroup](match[0], key)
        if new is None and match.lastgroup == "card" and (later := _card_inside(text, match)):
            end, match, new = later.end(), later, _card(later[0], key)
        if new is not None:
            parts += [text[at:match.start()], new]
            n, at = n + 1, end
        match = ANY.search(text, end)
    return "".join([*parts, text[at:]]), n


def _card_inside(text: str, match: re.Match) -> re.Match | None:
    """The first valid card number that begins within the match, as when another number stands right before it."""
    found = (CARD.match(text, i) for i in range(match.start() + 1, match.end()))
    return next((m for m in found if m and luhn(re.sub(r"\D", "", m[0]))), None)


DIGITS = re.compile(r"\d[\d ().+/-]*\d|[0-9A-Fa-f]{16}")
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
CARD = re.compile(PATTERNS["card"])


def permuted(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """Another number below ``size``, by a Feistel network; numbers that are not ``valid`` are permuted again.

    For one key and kind, this is a one-to-one mapping of the valid numbers.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    width = half + 7 >> 3
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            mixed = blake2b(right.to_bytes(width, "big"), key=key[:64], digest_size=min(64, width + 8), person=f"{kind[:8]}{i}".encode())
            left, right = right, left ^ int.from_bytes(mixed.digest(), "big") & mask
        value = left << half | right
        if value < size and valid(value):
            return value


def _digits(text: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True, keep: int = 0) -> str:
    """The text with other digits but for the first ``keep``."""
    digits = re.sub(r"\D", "", text)
    fixed, n = digits[:keep], len(digits) - keep
    new = fixed + f"{permuted(int(digits[keep:]), 10**n, key, f'{kind}{n}', lambda v: valid(fixed + f'{v:0{n}}')):0{n}}"
    left = iter(new)
    return re.sub(r"\d", lambda _: next(left), text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _card(text: str, key: bytes) -> str | None:
    """Card numbers become such numbers, and their first digit, the network's, stays; with a wrong check digit, it is no card."""
    return _digits(text, key, "card", luhn, keep=1) if luhn(re.sub(r"\D", "", text)) else None


NORTH_AMERICAN = re.compile(r"[2-9]\d\d[2-9]\d{6}")


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays, and no number begins with 0 or 1 that did not before.

    Numbers have 7 to 15 digits.  Without a country code or a word for telephone, they must be possible North American ones, and stay so.
    """
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text)
    keep = len(code[0]) - 1 if code else 0
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    if not code and not text[0].isalpha():
        return _digits(text, key, "phone", lambda d: bool(NORTH_AMERICAN.fullmatch(d))) if NORTH_AMERICAN.fullmatch(digits) else None
    usual = digits[keep] > "1"
    return _digits(text, key, "phone", lambda d: (d[keep] > "1") == usual, keep)


def _ssn(text: str, key: bytes) -> str | None:
    def valid(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    return _digits(text, key, "ssn", valid) if valid(text.replace("-", "")) else None


def _date(text: str, key: bytes) -> str | None:
    """Dates from 1900 to 2099 become such dates; what is no date stays.  With slashes, the month may come first."""
    parts = [int(x) for x in re.split(r"\D", text)]
    mark = re.search(r"\D", text)[0]
    orders = [(0, 1, 2)] if mark == "-" else [(2, 1, 0), (2, 0, 1)][: 1 + (mark == "/")]
    for order in orders:
        try:
            day = datetime.date(*(parts[i] for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + permuted(day, DAYS, key, "date"))
        values = dict(zip(order, (new.year, new.month, new.day), strict=True))
        return mark.join(f"{values[i]:0{4 if i == order[0] else 2}}" for i in range(3))
    return None


def _ip(text: str, key: bytes) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, permuted(value, 1 << 32, key, "ip", lambda v: 0 < v >> 24 < 224).to_bytes(4, "big")))


def _secret(text: str, key: bytes) -> str:
    """The same number has the same pseudonym in capitals and in small letters."""
    new = f"{permuted(int(text, 16), 16 ** len(text), key, f'hex{len(text)}'):0{len(text)}x}"
    return new.upper() if text.isupper() else new


def _email(text: str, key: bytes) -> str:
    """Letters of the name become letters, digits become digits; the provider stays."""
    name, _, domain = text.partition("@")
    sizes = [10 if c.isdecimal() else 26 if c.isalpha() else 1 for c in name]
    value, size = 0, 1
    for c, n in zip(name.lower(), sizes, strict=True):
        value = value * n + (ord(c) - (48 if n == 10 else 97)) % n
        size *= n
    value, out = permuted(value, size, key, f"mail{len(name)}"), []
    for c, n in zip(reversed(name), reversed(sizes), strict=True):
        value, digit = divmod(value, n)
        out.append(c if n == 1 else chr((48 if n == 10 else 97) + digit))
    return "".join(reversed(out)) + "@" + domain


KINDS = {"email": _email, "secret": _secret, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}
