"""Detect and redact credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regex runs only on its
keyword hits, anchored at the start of the keyword, and any embedded checksum is validated. The
keyword search runs on a lowercased copy of the text with all hex digits mapped to one symbol, so a
run of digits with no prefix can be matched as an ordinary keyword.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)

# Alphabets used to encode token checksums, and the Bech32 generator coefficients.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0OIl]", "", BASE62)
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Every match of ``pattern`` must start with one of the ``keywords``.

    The secret value is the first capture group, or the whole match if there is none. A match is
    reported only if its value has at least ``min_chars`` characters and passes ``checksum``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_chars: int = 0
    checksum: Callable[[str], bool] | None = None


def crc32_holds(token: str) -> bool:
    """Check that a token's last 6 characters are the base-62 CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[-36:-6].encode())


def luhn_holds(number: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def base58_holds(key: str) -> bool:
    """Validate a Base58Check checksum: the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_holds(key: str) -> bool:
    """Validate the checksum of a Bech32 string."""
    prefix, _, data = key.lower().rpartition("1")
    high, low = zip(*(divmod(ord(char), 32) for char in prefix), strict=True)
    residue = 1
    for value in (*high, 0, *low, *map(BECH32.index, data)):
        carry = residue >> 25
        residue = (residue & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            residue ^= term * (carry >> bit & 1)
    return residue == 1


# Provider-agnostic secret patterns.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_chars=12,
    ),
    Rule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_chars=18),
    Rule("hex", ("0" * 16,), "[0-9a-f]+", min_chars=16),
)

# Documented formats of specific tokens and keys.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=crc32_holds,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksum=crc32_holds),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        checksum=bech32_holds,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        checksum=base58_holds,
    ),
    Rule(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b[2-6]\d{3}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})\b",
        checksum=luhn_holds,
    ),
    Rule("slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-\d+-[A-Za-z0-9-]+", min_chars=30),
    Rule(
        "stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]+", min_chars=32
    ),
    Rule("jwt", ("eyJ",), r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}"),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{32,}+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``).

    A span covers the whole match, so an assignment's span starts at its keyword. Offsets are
    zero-based code points, and the end is exclusive. Each rule matches left to right without
    overlap, and a match that fails validation still consumes its text. Different kinds may overlap.
    Secrets are sorted by start offset, then by rule order.

    Null or empty text has no secrets; long text is not truncated. Rows are independent, so ids may
    be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [scanner.spans(text.as_py() or "") for text in texts], SPANS_TYPE
        )

    return docs.select("doc_id", scan_udf("text").alias("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secret values that ``find_secrets`` detects with ``placeholder``.

    Overlapping values are merged into one placeholder, and assignments keep their keyword. All rows
    and columns are preserved, and null text stays null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        originals = (text.as_py() for text in texts)
        redacted = (text and scanner.redact(text, placeholder) for text in originals)
        return pa.array(redacted, pa.string(), size=len(texts))

    return docs.withColumn("text", redact_udf("text"))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold(keyword)].add(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = [
            (match.start(), rule_id, match.end())
            for rule_id, match in self._matches(text)
        ]
        return [
            (self.rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            _value_span(match) for _, match in self._matches(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _matches(self, text: str) -> Iterator[tuple[int, re.Match]]:
        """Yield a (rule index, match) pair for each match that passes validation."""
        last_match_end = [0] * len(self.rules)
        for end_index, (keyword_length, rule_ids) in self.automaton.iter(_fold(text)):
            start = end_index + 1 - keyword_length
            for rule_id in rule_ids:
                rule = self.rules[rule_id]
                pattern = self.patterns[rule_id]
                if start >= last_match_end[rule_id] and (
                    match := pattern.match(text, start)
                ):
                    last_match_end[rule_id] = match.end()
                    value_start, value_end = _value_span(match)
                    is_valid = rule.checksum is None or rule.checksum(
                        text[value_start:value_end]
                    )
                    if is_valid and value_end - value_start >= rule.min_chars:
                        yield rule_id, match


def _value_span(match: re.Match) -> tuple[int, int]:
    return match.span(min(match.re.groups, 1))


def _fold(text: str) -> str:
    """Normalize case and hex digits for the keyword search, preserving character offsets."""
    return text.encode("ascii", "replace").translate(FOLD_TABLE).decode()


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
